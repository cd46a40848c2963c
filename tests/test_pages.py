from pyspark.sql import functions as F

from heliomood.plans import pages


def test_plain_text_decodes_all_references(spark):
    rows = [("<p>caf&eacute; &#8364;5&nbsp;&#x41;</p><script>no</script>b &lt;i&gt; &middot; &copy;", "café €5 A\nb <i> · ©"), ("a & b", "a & b"), (None, None), ("", "")]
    df = spark.createDataFrame(rows, "html string, text string")
    assert [r[0] for r in df.select(pages.plain_text(F.col("html"))).collect()] == [t for _, t in rows]


def test_link_graph(spark):
    html = """<A class=x title='href="no"' HREF = "/b?x=1&amp;y=2#frag" rel=nofollow>1</a> <a href="/b?x=1&y=2" title="later">2</a>
        <a data-href="/no">3</a><a href='https://OTHER.example/'>4</a><a href=c.html title>5</a><a href="#self">6</a><a href="">7</a>
        <a href="Mailto:x@a.example">8</a><a href=" javascript:void(0)">9</a><abbr href="/no">10</abbr><a href="http://[bad/">11</a>
        <a title="a > b" href="http://A.example/dir/page">12</a>"""
    df = spark.createDataFrame([(1, "http://a.example/dir/page", html, 0), (2, None, '<a href="http://a.example/x">', 0), (3, "http://a.example/", None, 0), (2, None, '<a href="x">', 0)],
                               "page_id long, url string, html string, target int")
    got = {(r.page_id, r.target): (r.title, r.rel, r.external) for r in pages.link_graph(df).collect()}
    assert got == {
        (1, "http://a.example/b?x=1&y=2"): ('href="no"', "nofollow", False), (1, "https://OTHER.example/"): (None, None, True),
        (1, "http://a.example/dir/c.html"): ("", None, False), (1, "http://A.example/dir/page"): ("a > b", None, False),
        (2, "http://a.example/x"): (None, None, True)}
