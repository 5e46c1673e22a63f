import hashlib
import random
import shutil
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from rallylab.llm.pieces import resolve_tokenizer_path
from rallylab.llm.queries import WORD_TOKENIZER
from rallylab.sources.tables import read_published
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    abusive,
    sorted_tuples,
    prose,
    spam,
    table,
)

CLEAN = range(240)
SPAM = range(300, 360)
ABUSIVE = range(400, 520)
COPIES = range(600, 620)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(19)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    generators = {CLEAN: prose, SPAM: spam, ABUSIVE: abusive}
    texts = {
        doc_id: generate(rng, rng.randint(60, 150))
        for ids, generate in generators.items()
        for doc_id in ids
    }
    texts[0] = prose(rng, 3_000)
    texts |= {doc_id: texts[doc_id - 600].lower() for doc_id in COPIES} | {
        600: f"{texts[0]} kalo",
        700: None,
        701: "",
    }
    rows = [(doc_id, text, "xx", "abc"[doc_id % 3]) for doc_id, text in texts.items()]
    rows += [rows[30], (None, prose(rng, 90), None, None)]
    table(spark, rows, DOCUMENTS_SCHEMA, clashing=True).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels = [
        (doc_id, int(doc_id not in SPAM), int(doc_id in ABUSIVE))
        for ids in generators
        for doc_id in ids
    ]
    table(spark, labels, "doc_id bigint, quality int, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_applies_every_stage_and_reuses_outputs_on_rerun(spark, corpus, tmp_path):
    token_rows = corpus_pipeline.run(spark, corpus, str(tmp_path)).collect()

    stage_dfs = [
        read_published(spark, f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    high_quality, non_toxic, deduplicated, mixed = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs
    )
    assert all(
        df.dtypes == spark.read.parquet(f"{corpus}/documents.parquet").dtypes
        for df in stage_dfs
    )
    assert high_quality == Counter([*CLEAN, *ABUSIVE, *COPIES, 30, None])
    assert non_toxic == Counter([*CLEAN, *COPIES, 30, None])
    assert deduplicated == Counter([*CLEAN, None])
    assert mixed.keys() < deduplicated.keys() and max(mixed.values()) == 3
    assert Counter(row.doc_id for row in token_rows) == mixed
    assert all(len(row.packed_ids) == 4 * row.n_tokens > 0 for row in token_rows)
    assert sorted_tuples(
        corpus_pipeline.run(spark, corpus, str(tmp_path)).collect()
    ) == sorted_tuples(token_rows)
    assert len(list(tmp_path.glob("*/*"))) == len(corpus_pipeline.STAGES)


def test_recomputes_stages_when_input_changes(spark, corpus, tmp_path, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("late", lambda spark, docs_df, _: docs_df.where("doc_id > 700"))],
    )
    corpus_dir = str(shutil.copytree(corpus, tmp_path / "corpus"))
    assert corpus_pipeline.run(spark, corpus_dir, f"{tmp_path}/out").count() == 1
    new_docs_df = table(
        spark, [(702, "new", "xx", "a")], DOCUMENTS_SCHEMA, clashing=True
    )
    new_docs_df.write.mode("append").parquet(f"{corpus_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, corpus_dir, f"{tmp_path}/out").count() == 2


def test_very_long_texts_are_scored_and_tokenized_without_truncation(spark, corpus):
    rng = random.Random(20)
    clean_text = prose(rng, 200_000)
    text_with_toxic_suffix = f"{prose(rng, 200_000)} {abusive(rng, 20)}"
    rows = [
        (1, clean_text, "xx", "a"),
        (2, f"{clean_text} kalo", "xx", "a"),
        (3, text_with_toxic_suffix, "xx", "a"),
    ]
    doc_ids_per_stage = []
    for _, stage in corpus_pipeline.STAGES:
        rows = stage(spark, table(spark, rows, DOCUMENTS_SCHEMA), corpus).collect()
        doc_ids_per_stage.append(sorted(row.doc_id for row in rows))

    assert doc_ids_per_stage == [[1, 2, 3], [1, 2], [1], [1], [1]]
    ids = (
        Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
        .encode(clean_text, add_special_tokens=False)
        .ids
    )
    assert (
        rows[0].ids_sha256
        == hashlib.sha256(
            b"".join(token_id.to_bytes(4, "little") for token_id in ids)
        ).hexdigest()
    )


@pytest.mark.parametrize(
    "name, kept",
    [
        ("quality", []),
        ("toxicity", [1, 2, 2]),
        ("near_duplicates", [1]),
        ("mixing", []),
        ("tokens", [1, 2, 2]),
    ],
)
def test_stages_handle_empty_texts_and_tables(spark, corpus, name, kept):
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = [(1, None, None, None), (2, "", "xx", "a"), (2, "", "xx", "a")]
    assert (
        sorted(
            row.doc_id
            for row in stage(
                spark, table(spark, rows, DOCUMENTS_SCHEMA), corpus
            ).collect()
        )
        == kept
    )
    assert stage(spark, table(spark, [], DOCUMENTS_SCHEMA), corpus).collect() == []
