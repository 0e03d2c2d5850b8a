"""End-to-end tests for the corpus pipeline, and empty-input tests for every job."""

import random
import string

import pyarrow as pa
import pytest

import corpus_pipeline
from tablewright.llm import jobs
from tablewright.plans import discover_jobs
from tablewright.session import create_local_df
from tablewright.sources.outputs import OutputFolder
from tests.llm.corpus import CONFLICTING_COLUMNS, prose
from tests.llm.test_tokens import reference_token_ids
from tests.tables import add_file


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    def make_text(seed: int, word_count: int = 100) -> str:
        return " ".join(prose(seed, word_count))

    # The email address is synthetic.
    texts = {doc_id: make_text(doc_id) for doc_id in range(10)} | {
        10: None,
        11: "",
        12: "12 34 !!",
        13: make_text(3),
        14: make_text(4, 97),
    }
    texts |= {
        15: f"{make_text(15)} {make_text(99, 20)}",
        16: f"{make_text(16)} jo@example.com",
        17: make_text(17, 12_000),
        None: make_text(18),
    }
    rows = [
        {"doc_id": doc_id, "text": text, "lang": "xx", "source": "s", "n_chars": 0}
        for doc_id, text in texts.items()
    ]
    documents = pa.Table.from_pylist(
        [row | dict.fromkeys(CONFLICTING_COLUMNS, "mine") for row in rows + rows[:2]]
    )
    add_file(tmp_path, "documents", documents)
    add_file(
        tmp_path, "benchmark", pa.table({"item_id": [1], "text": [make_text(99, 20)]})
    )

    result = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).collect()
    stage_dfs = [
        OutputFolder(spark, tmp_path / "out").read_table(name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.columns == documents.column_names for df in stage_dfs)
    dropped_ids = [
        set(texts) - {row.doc_id for row in df.collect()} for df in stage_dfs
    ]
    assert dropped_ids == [set(range(10, end)) for end in (13, 15, 16, 16)]
    assert (
        stage_dfs[-1].filter("n_chars = length(text)").count()
        == len(result)
        == len(texts) - 6
    )
    texts[16] = f"{make_text(16)} [EMAIL]"
    assert [row.token_ids for row in result] == reference_token_ids(
        [texts[row.doc_id] for row in result]
    )
    assert all(row.round_trips for row in result)


@pytest.mark.parametrize("count", [1, 2, 4])
def test_drops_gibberish_and_unknown_languages_but_keeps_clean_and_bilingual_texts(
    spark, count
):
    # The languages and the gibberish are synthetic.
    known_langs = [
        "ka lo mi ren tu",
        "ak ol im ner ut",
        "да ни ко ра",
        "sha vor il be",
    ][:count]
    valid_rows = [
        (" ".join(prose(seed, 60, lang)), lang)
        for lang in known_langs
        for seed in range(20)
    ]
    valid_rows += [
        (
            " ".join(
                prose(50, word_count, known_langs[0])
                + prose(51, word_count, known_langs[-1])
            ),
            None,
        )
        for word_count in (2, 80)
    ]
    gibberish = "".join(
        random.Random(0).choices(string.ascii_lowercase + " " * 5, k=400)
    )
    invalid_rows = [
        (" ".join(prose(1, 80, lang)), None) for lang in ("ki la mo ran te", "λα μο πι")
    ]
    invalid_rows += [(gibberish, known_langs[0]), ("qqq" * 99, None)]
    filtered_df = corpus_pipeline.identify_language(
        spark,
        create_local_df(spark, valid_rows + invalid_rows, "text string, lang string"),
        "",
    )
    assert sorted(row.text for row in filtered_df.collect()) == sorted(
        text for text, _ in valid_rows
    )


@pytest.mark.parametrize(
    "job",
    [*discover_jobs(jobs).values(), corpus_pipeline.run],
    ids=lambda job: job.__name__,
)
def test_empty_tables_give_empty_results(spark, empty_corpus_dir, job):
    result_df = job(spark, empty_corpus_dir)
    assert result_df.collect() == [] and len(result_df.columns) >= 3
