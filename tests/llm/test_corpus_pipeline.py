"""End-to-end pipeline tests on a synthetic corpus with known toxic and duplicate documents."""

import corpus_pipeline
from martflow.llm.jobs import PIECE_MODEL, tokenizer_path
from martflow.llm.pieces import decode_pieces
from tests.llm.support import EDGE_CASE_ROWS, documents, random_text
from tests.support import row_multiset, read_parquet_bytes, create_df


def write_corpus(data_dir, rows, labels):
    docs = documents(rows, "source string")
    docs.write.parquet(str(data_dir / "documents.parquet"))
    create_df(labels, "doc_id bigint, toxic int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return docs


def test_pipeline_applies_all_stages_and_skips_them_on_rerun(spark, tmp_path):
    clean = [
        (100 + i, random_text(i + 1, 2000 if i == 0 else 30), "ab"[i % 2])
        for i in range(40)
    ]
    toxic = [(200 + i, random_text(50 + i, 30) + " zorp blarg", "a") for i in range(40)]
    duplicates = [(300, clean[1][1].upper(), "b"), (301, clean[0][1] + " more", "b")]
    rows = [*clean, *toxic, *duplicates, *((*row, None) for row in EDGE_CASE_ROWS)]
    docs = write_corpus(
        tmp_path, rows, [(row[0], int(row in toxic)) for row in clean + toxic]
    )

    output_dir = tmp_path / "out"
    encoded = corpus_pipeline.run(spark, str(tmp_path), str(output_dir))
    names = [name for name, _ in corpus_pipeline.STAGES[:-1]]
    stages = {
        name: spark.read.parquet(str(next((output_dir / name).iterdir())))
        for name in names
    }
    ids = {
        name: {row.doc_id for row in stage.collect()} for name, stage in stages.items()
    }
    assert all(stage.dtypes == docs.dtypes for stage in stages.values())
    assert {row[0] for row in rows} - ids["toxicity"] == set(range(200, 240))
    assert ids["toxicity"] - ids["exact_dedup"] == {1, 4, 101, -(2**63)}
    assert ids["exact_dedup"] - ids["near_dedup"] == {3, 301}
    mixed = row_multiset(stages["mixing"]["doc_id", "text"])
    assert set(mixed.values()) == {1, 2}
    assert row_multiset(decode_pieces(encoded, tokenizer_path(PIECE_MODEL))) == mixed

    files_before_rerun = read_parquet_bytes(output_dir)
    corpus_pipeline.run(spark, str(tmp_path), str(output_dir))
    assert read_parquet_bytes(output_dir) == files_before_rerun


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_corpus(tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
