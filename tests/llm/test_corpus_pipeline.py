"""Stages of the corpus preparation on small rows."""

import random

import corpus_pipeline

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "so") for b in ("n", "rit", "va", "pel", "dos", "m", "gu")]


def prose(n, seed):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def test_rows_with_null_or_shared_ids_are_judged_each(spark, tmp_path):
    item = prose(30, 1)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = [(i, prose(60, 10 + k)) for k, i in enumerate([None, None, None, 7, 7, 8])]
    copies = [clean[0], clean[3], (9, clean[5][1]), (None, clean[5][1])]
    leaks = [(i, f"{prose(40, 90 + k)} {item}") for k, i in enumerate([None, 7])]
    docs = spark.createDataFrame(clean + copies + leaks, "doc_id long, text string")
    once = corpus_pipeline.drop_near_copies(spark, docs, str(tmp_path))
    by_text = lambda rows: sorted(rows, key=lambda r: r[1])
    assert by_text(map(tuple, once.collect())) == by_text(clean + leaks)
    assert by_text(map(tuple, corpus_pipeline.drop_benchmark_leaks(spark, once, str(tmp_path)).collect())) == by_text(clean)


def test_toxic_documents_go_and_own_columns_stay(spark, tmp_path):
    # "grobvek" stands for an insult in these made-up texts.
    toxic = lambda i: i % 4 == 0
    rows = [(i, f"{prose(20, i)}. {'you grobvek ' if toxic(i) else ''}{prose(8, -i)}.", f"own {i}", "x") for i in range(400)]
    rows += [(None, None, None, None), (400, "", "own", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxicity string, Toxic_Spans string")
    (spark.createDataFrame([(i, int(toxic(i))) for i in range(0, 400) if i % 5], "doc_id long, toxic int")
     .write.parquet(str(tmp_path / "labels.parquet")))
    kept = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert kept.schema == docs.schema
    assert sorted(map(tuple, kept.collect()), key=str) == sorted((r for r in rows if r[0] is None or r[0] == 400 or not toxic(r[0])), key=str)


def test_credentials_are_blanked_out(spark, tmp_path):
    # All credentials here are made up for the test.
    docs = spark.createDataFrame([(1, "a token=abcdefabcdefabcdef b", 28, "mine"), (2, "plain", 5, None), (3, None, None, "mine")],
                                 "doc_id long, text string, n_chars int, spans string")
    clean = corpus_pipeline.redact_secrets(spark, docs, str(tmp_path))
    assert clean.schema["n_chars"].dataType == docs.schema["n_chars"].dataType
    assert sorted(map(tuple, clean.collect())) == [(1, "a [redacted] b", 14, "mine"), (2, "plain", 5, None), (3, None, None, "mine")]


def test_the_mix_keeps_what_it_takes(spark, tmp_path):
    docs = spark.createDataFrame([(i, prose(50, i), "abc"[i % 3]) for i in range(300)] + [(300, "", "a"), (301, None, None)],
                                 "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix(spark, docs, str(tmp_path)).collect()
    taken = {s: sum(r.mix_taken for r in mixed if r.source == s) for s in "abc"}
    # 150% of 15,000 words by weights 3, 1 and 2; a stops at twice its size, the rest is shared 1 to 2.
    assert {s: round(n / 100) for s, n in taken.items()} == {"a": 100, "b": 42, "c": 83}
    assert all(r.mix_taken > 0 and r.doc_id < 300 for r in mixed)
