"""Each stage of the corpus pipeline on a few rows of its own. All texts are made up."""

import random

import pytest
from invented import sentence
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, known_language, one_of_each_group, without_benchmarks, without_repeated_passages

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"


def changed(*places):
    """A hundred different words, of which those at `places` are others."""
    return " ".join(f"new{k}" if k in places else f"word{k}" for k in range(100))


def test_copies_with_a_few_other_words_are_dropped(spark):
    # Two other words leave 81 % of the runs of five words, but only 88 % of those of three; three leave 73 %.
    docs = spark.createDataFrame([(1, changed()), (2, changed(30, 60)), (3, changed(20, 50, 80))], "doc_id long, text string")
    assert {r["doc_id"] for r in one_of_each_group(spark, docs, "").collect()} == {1, 3}


@pytest.fixture(scope="module")
def passage():
    return sentence(random.Random(3), 80)


@pytest.fixture
def odd(spark, passage):
    """Clean documents that share an id or have none, exact repeats, a leak, a shared passage, and rows without words."""
    rng = random.Random(4)
    clean = [(k, sentence(rng, 60)) for k in (1, 1, None, None, 2)]
    rows = [*clean, clean[0], clean[2], (3, passage), (None, f"{sentence(rng, 50)} {passage} {sentence(rng, 50)}"), (4, None), (None, ""), (5, "12 !?")]
    return spark.createDataFrame([(k, t, "aa", "s", len(t or "")) for k, t in rows], COLUMNS), {t for _, t in clean}


def texts_of(docs):
    return [r["text"] for r in docs.collect()]


def test_language_stage_keeps_what_it_can_tell(spark, odd):
    docs, clean = odd
    got = known_language(spark, docs, "")
    assert got.columns == docs.columns and clean <= set(texts_of(got)) and not {None, "", "12 !?"} & set(texts_of(got))
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert known_language(spark, unlabelled, "").count() == docs.count()


def test_near_duplicate_stage_goes_by_text_not_by_id(spark, odd):
    docs, clean = odd
    got = texts_of(one_of_each_group(spark, docs, ""))
    assert len(got) == len(set(got)) and clean | {None} <= set(got)


def test_passage_stage_cuts_only_what_repeats(spark, odd, passage):
    docs, clean = odd
    got = texts_of(without_repeated_passages(spark, docs.dropDuplicates(["doc_id", "text"]), ""))
    assert clean <= set(got) and not any(passage in (t or "") for t in got) and len([t for t in got if t and len(t.split()) == 100]) == 1


def test_benchmark_stage_drops_leaks_without_an_id(spark, odd, passage, tmp_path):
    docs, clean = odd
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = texts_of(without_benchmarks(spark, docs, str(tmp_path)))
    assert len(got) == docs.count() - 2 and clean <= set(got)


def test_stages_of_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    none = spark.createDataFrame([], COLUMNS)
    assert [stage(spark, none, str(tmp_path)).count() for _, stage in STAGES] == [0] * 5
