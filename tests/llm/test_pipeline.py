import corpus_pipeline
from footfall.llm import queries
from footfall.runtime import materialize
from tests.llm.support import generate_text, with_conflicting_columns, write_corpus
from tests.support import collect_sorted_rows

BOILERPLATE_LINE = generate_text(99, 8)
# Synthetic email address and low-quality text.
EMAIL_ADDRESS = "jo@mail.example.com"
LOW_QUALITY_TEXT = generate_text(98).replace(" ", "### ")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [(n, generate_text(n)) for n in range(20)]
    rejected = [
        (20, LOW_QUALITY_TEXT),
        (21, "too short"),
        (22, None),
        (23, ""),
        (24, f"{BOILERPLATE_LINE}\n{LOW_QUALITY_TEXT}"),
    ]
    with_boilerplate = [
        (n, f"{BOILERPLATE_LINE}\n{generate_text(n)}") for n in (-3, -2, -1)
    ]
    duplicates = [clean[0], (30, generate_text(1)), (31, generate_text(2) + " more")]
    edge_cases = [
        (40, f"{generate_text(40)} {EMAIL_ADDRESS}"),
        (41, generate_text(41, 20_000)),
        (None, generate_text(42)),
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=clean + rejected + with_boilerplate + duplicates + edge_cases,
        labels=[(n, 1, 0) for n in (*range(10), 41)],
    )

    docs_df = queries.table(spark, data_dir, "documents")
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(
            stage(
                spark,
                with_conflicting_columns(docs_df, "kept", "n_lines", "spans", "length"),
                data_dir,
            ),
            name,
        )
        outputs.append(docs_df)
    assert all(
        output.dtypes == queries.table(spark, data_dir, "documents").dtypes
        for output in outputs[:-1]
    )
    filtered, line_deduped, doc_deduped, redacted = (
        collect_sorted_rows(output, "doc_id", "text") for output in outputs[:-1]
    )

    assert set(filtered) == set(clean + with_boilerplate + duplicates + edge_cases)
    assert set(line_deduped) - set(filtered) == {
        (-3, generate_text(-3)),
        (-2, generate_text(-2)),
    }
    assert len(doc_deduped) == len(set(doc_deduped)) and set(line_deduped) - set(
        doc_deduped
    ) == set(duplicates[1:])
    assert [doc_id for doc_id, _ in set(redacted) - set(doc_deduped)] == [
        40
    ] and EMAIL_ADDRESS not in dict(redacted)[40]
    assert outputs[3].filter("n_chars != length(text)").count() == 0
    assert collect_sorted_rows(outputs[4].filter("piece = 0"), "doc_id") == [
        (doc_id,) for doc_id, _ in redacted
    ]


def test_empty_table(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
