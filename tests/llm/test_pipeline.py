import pytest
from pyspark.sql.functions import length, lit, raise_error

import corpus_pipeline
from tests.checks import assert_same_rows, index_by, session_settings, to_tuples
from tests.llm.corpus import make_documents_df, replace_random_words, prose
from tests.llm.test_packing import (
    expected_pieces,
    validate_and_count_sequences,
    vocabulary,
)
from tillbook.llm.columns import store

# Column names that the stages use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "kept",
    "spans",
    "rest",
    "verdict",
    "reference",
    "component_id",
    "_slice",
    "a.b",
)


def run_stages_separately(spark, docs) -> list:
    results = []
    for name, stage in corpus_pipeline.STAGES:
        docs = store(stage(spark, docs, "unused"), name)
        results.append(docs)
    return results


def test_stages_transform_documents_and_preserve_schema(spark):
    shared_passage = prose(3, 80)
    unique_text = prose(5, 150)
    # The password is a dummy test value.
    texts = {n: prose(n, 200) for n in range(10, 40)} | {
        40: prose(1, 200).upper(),
        41: None,
        42: prose(10, 200),
        43: replace_random_words(prose(11, 200), 1, 2),
        44: f"{prose(4, 150)} {shared_passage}",
        45: f"{unique_text}\n{shared_passage}",
        46: f"{prose(6, 200)} password: made-up-1",
        47: prose(7, 20_000),
        None: prose(8, 200),
    }
    rows = [(n, text, "en" if n != 12 else None) for n, text in texts.items()]
    docs = make_documents_df(spark, [*rows, rows[0]]).withColumns(
        {"n_chars": length("text").cast("bigint")}
        | dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))
    )
    *filtered_dfs, packed_df = run_stages_separately(spark, docs)
    assert all(df.dtypes == docs.dtypes for df in filtered_dfs)

    dropped_ids = [
        texts.keys() - {row[0] for row in to_tuples(df)} for df in filtered_dfs
    ]
    assert dropped_ids == [{40, 41}, *[{40, 41, 42, 43}] * 3]
    expected = {n: text for n, text in texts.items() if n not in dropped_ids[-1]}
    expected |= {45: f"{unique_text}\n", 46: texts[46].replace("made-up-1", "[SECRET]")}
    actual = index_by(filtered_dfs[-1], "doc_id", "text", "n_chars", "row")
    assert actual == {n: (text, len(text), "mine") for n, text in expected.items()}
    pieces = expected_pieces(list(expected.items()), 4096, vocabulary())
    assert_same_rows((row[:5] for row in to_tuples(packed_df)), pieces)


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, "", None)]], ids=["none", "blank"]
)
def test_each_stage_handles_empty_input_and_blank_text(spark, rows):
    docs = make_documents_df(spark, rows)
    counts = [
        stage(spark, docs, "unused").count() for _, stage in corpus_pipeline.STAGES
    ]
    assert counts == [0, *[len(rows)] * 4]


def test_run_leaves_only_stage_outputs_in_checkpoint_dir(spark, data_root, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            packed_df = corpus_pipeline.run(spark, str(data_root / "sf0.001"))
    checkpoint_names = [path.name.split("-")[1] for path in tmp_path.iterdir()]
    assert sorted(checkpoint_names) == sorted(
        name for name, _ in corpus_pipeline.STAGES
    )
    assert validate_and_count_sequences(to_tuples(packed_df.drop("ids")), 4096) > 1


def test_failed_run_resumes_after_last_completed_stage(
    spark, data_root, tmp_path, monkeypatch
):
    started_stages, failing_stages = [], {"second"}

    def make_stage(name: str) -> tuple:
        def apply(spark, docs, sf_dir):
            started_stages.append(name)
            text = (
                raise_error("stopped").cast("string")
                if name in failing_stages
                else lit(name)
            )
            return docs.withColumn(name, text)

        return name, apply

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_stage("first"), make_stage("second")]
    )
    input_dir = str(data_root / "sf0.001")
    work_dir = str(tmp_path / "work")
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, input_dir, work_dir)
    failing_stages.clear()
    result = corpus_pipeline.run(spark, input_dir, work_dir)
    assert started_stages == ["first", "second", "second"]
    assert set(to_tuples(result.select("first", "second"))) == {("first", "second")}
    assert (
        result.count() == spark.read.parquet(f"{input_dir}/documents.parquet").count()
    )
    with pytest.raises(ValueError, match="was made from"):
        corpus_pipeline.run(spark, str(data_root / "sf0.01"), work_dir)
