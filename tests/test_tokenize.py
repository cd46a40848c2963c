from heliomood.functions.tokenize import sentence_tokens, split_chunk, tokens
from heliomood.operators.text import sentence_tokens_col


def test_edges_are_cut_and_specials_kept():
    assert split_chunk("(hallo),") == ["(", "hallo", ")", ","]
    assert split_chunk(":-)") == [":-)"]
    assert split_chunk(":D") == [":D"]
    assert split_chunk("(!)") == ["(!)"]
    assert split_chunk("http://x.nl/a?b.") == ["http://x.nl/a?b."]
    assert split_chunk("@jan:") == ["@jan", ":"]
    assert split_chunk("#tag!!") == ["#tag", "!", "!"]
    assert split_chunk("don't") == ["do", "n't"]


def test_sentences():
    got = sentence_tokens("Ja. Nee... Echt?!\n \nNog een")
    assert got == [(0, "Ja"), (0, "."), (1, "Nee"), (1, "."), (2, "."), (3, "."), (4, "Echt"), (4, "?"),
                   (5, "!"), (6, "Nog"), (6, "een")]
    assert sentence_tokens(None) == []
    assert tokens("a  b\tc\n") == ["a", "b", "c"]


def test_token_column_keeps_null_and_empty_texts_apart(spark):
    texts = spark.createDataFrame([(1, "Hi. You"), (2, None), (3, ""), (4, "x")], "id long, text string").coalesce(1)
    found = {r.id: r.t and [tuple(w) for w in r.t] for r in texts.select("id", sentence_tokens_col("text").alias("t")).collect()}
    assert found == {1: [(0, "Hi"), (0, "."), (1, "You")], 2: None, 3: [], 4: [(0, "x")]}
