import os
import random

from tokenizers import Tokenizer

import corpus_pipeline


def test_stages_take_effect_and_keep_clean_documents(spark, tmp_path):
    rnd = random.Random(11)
    good = [f"word{i}" for i in range(900)]
    bad = [f"{w}$$$" for w in good]
    text = lambda words, n=120: " ".join(rnd.choice(words) for _ in range(n))
    # Made-up documents: clean ones, junk, a copy, one with a benchmark text, one with a credential.
    rows = [(i, text(good), "en", "a" if i % 3 else "b", 0) for i in range(300)]
    rows += [(1000 + i, text(bad), "en", "a", 0) for i in range(150)]
    item, key = text(good, 30), "AKIA" + "Q7" * 8
    rows += [(2000, rows[7][1], "en", "a", 0), (2001, text(good) + " " + item, "en", "a", 0), (2002, f"{text(good)} {key}", None, None, 0)]
    root = f"file://{tmp_path}"
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i < 300), 0) for i, *_ in rows[:450]], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    docs, left = spark.read.parquet(f"{root}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, root)
        assert after.columns == docs.columns
        docs = corpus_pipeline.stored(after, name)
        left[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    clean = set(range(300)) | {2002}
    assert left["quality"] == clean | {2000, 2001}
    assert left["near_duplicates"] == clean | {2001}
    assert left["decontamination"] == left["secrets"] == clean
    redacted = docs.where("doc_id = 2002").first()
    assert redacted.text.endswith(" [secret]") and redacted.n_chars == len(redacted.text)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = sum(len(tokenizer.encode(r.text, add_special_tokens=False).ids) + 1 for r in docs.collect())
    assert corpus_pipeline.run(spark, root).agg({"length": "sum"}).first()[0] == want


def test_odd_rows_and_clashing_names(spark, tmp_path):
    columns = "doc_id long, text string, lang string, source string, n_chars long, _quality string, spans string, _known string, _spans string"
    # Made-up documents, two of them with a made-up credential.
    rows = [(i, t, None, None, None, "q", "s", "k", "p") for i, t in enumerate(
        [None, "", "", "plain words in a row", "plain words in a row", f"key AKIA{'Q7' * 8}", "one", " \n", "two words"])]
    root = f"file://{tmp_path}"
    spark.createDataFrame([(i, 1, 0) for i in range(9)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    for some in (rows, []):
        docs = spark.createDataFrame(some, columns)
        for name, stage in corpus_pipeline.STAGES[:-1]:
            after = stage(spark, docs, root)
            assert after.columns == docs.columns
            docs = corpus_pipeline.stored(after, name)
        left = {r.doc_id: r for r in docs.collect()}
        assert set(left) == ({0, 3, 5, 6, 8} if some else set())
        assert all((r._quality, r.spans, r._known, r._spans) == ("q", "s", "k", "p") for r in left.values())
        assert corpus_pipeline.STAGES[-1][1](spark, docs, root).select("doc_id").distinct().count() == len(left)
