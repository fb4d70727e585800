import random

import pytest

from corpus_pipeline import STAGES, run
from peerlens.llm.frames import store
from tests.llm.corpus import make_df, generate_prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BOILERPLATE_FOOTER = "This made up notice is the last line on pages of all the sites."


@pytest.fixture(scope="module")
def outputs(spark):
    """Return each stage's output rows for a synthetic corpus.

    The corpus includes low-quality text, a boilerplate line, duplicates, nulls and column name collisions.
    """
    rng = random.Random(1)
    clean = [generate_prose(rng, 10) for _ in range(120)]
    texts = {
        n: f"{text}\n{BOILERPLATE_FOOTER}" if n < 20 else text
        for n, text in enumerate(clean)
    }
    texts |= {
        200: None,
        201: "",
        202: "spam " * 100,
        203: " ".join(f"{word}###" for word in generate_prose(rng).split()),
    }
    texts |= {
        300: clean[0],
        301: f"{clean[1]} One more line.",
        None: generate_prose(rng, 2000),
    }
    rows = [
        (n, text, rng.choice(["en", "de"]), f"site{(n or 0) % 6}", len(text or ""))
        for n, text in texts.items()
    ]
    rows += [rows[50], (400, generate_prose(rng), None, None, None)]
    docs = make_df(
        spark,
        [(*row, "a", "b", "c") for row in rows],
        f"{SCHEMA}, kept string, topic string, `x.y` string",
    )
    results = {"input": docs.collect()}
    for name, stage in STAGES:
        docs = store(stage(spark, docs, ""))
        results[name] = docs.collect()
    return results


def ids(rows):
    return sorted((row.doc_id for row in rows), key=str)


def test_all_stages_except_last_preserve_columns(outputs):
    for name, _ in STAGES[:-1]:
        assert outputs[name][0].__fields__ == outputs["input"][0].__fields__
        assert {row[5:] for row in outputs[name]} == {("a", "b", "c")}


def test_quality_rules_drop_only_low_quality_documents(outputs):
    assert ids(outputs["quality_rules"]) == [
        n for n in ids(outputs["input"]) if n not in range(200, 204)
    ]


def test_line_dedup_removes_boilerplate_and_updates_lengths(outputs):
    assert ids(outputs["line_dedup"]) == ids(outputs["quality_rules"])
    assert all(
        BOILERPLATE_FOOTER not in row.text and row.n_chars in (None, len(row.text))
        for row in outputs["line_dedup"]
    )


def test_near_dedup_keeps_one_document_per_group(outputs):
    assert ids(outputs["near_dedup"]) == sorted([*range(120), 400, None], key=str)


def test_encodes_only_sampled_documents(outputs):
    assert set() < set(outputs["source_mixing"]) < set(outputs["near_dedup"])
    assert ids(outputs["bpe_encoding"]) == ids(outputs["source_mixing"])
    assert all(
        row.round_trips and row.n_tokens == len(row.ids) > 0
        for row in outputs["bpe_encoding"]
    )


def test_all_stages_handle_empty_table(spark, tmp_path):
    make_df(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert run(spark, str(tmp_path)).collect() == []


def test_keeps_first_copy_of_text_duplicated_across_sources(spark):
    rng = random.Random(2)
    duplicate_text = generate_prose(rng, 10)
    unique_texts = [generate_prose(rng, 10) for _ in range(4)]
    # The footer appears in four sources, and reaches five only if the duplicates count toward the source of doc_id 10.
    rows = [
        (n, f"{text}\n{BOILERPLATE_FOOTER}", f"site{n}")
        for n, text in enumerate(unique_texts)
    ]
    sources = {
        9: None,
        10: "site4",
        11: "site0",
        12: "site1",
        13: "site2",
        None: "site3",
    }
    rows += [
        (n, f"{duplicate_text}\n{BOILERPLATE_FOOTER}", source)
        for n, source in sources.items()
    ]
    docs = make_df(
        spark, [(n, text, "en", source, len(text)) for n, text, source in rows], SCHEMA
    )
    for name in ("line_dedup", "near_dedup"):
        docs = store(dict(STAGES)[name](spark, docs, ""))
    assert sorted(docs.select("doc_id", "text").collect()) == [
        *enumerate(unique_texts),
        (9, duplicate_text),
    ]


def test_line_dedup_keeps_one_full_syndicated_article_and_no_stubs(spark):
    rng = random.Random(3)
    article = generate_prose(rng, 40)
    unique_text = generate_prose(rng, 10)
    texts = [f"{article}\nBrought to you by site{n}." for n in range(6)] + [
        f"{unique_text}\n{article.splitlines()[0]}"
    ]
    docs = make_df(
        spark,
        [(6 - n, text, "en", f"site{n}", len(text)) for n, text in enumerate(texts)],
        SCHEMA,
    )
    result = dict(STAGES)["line_dedup"](spark, docs, "")
    assert sorted(result.select("doc_id", "text").collect()) == [
        (0, unique_text),
        (1, texts[5]),
    ]


@pytest.mark.parametrize("name", [name for name, _ in STAGES[1:]])
def test_each_downstream_stage_passes_through_null_and_empty_texts(spark, name):
    rows = [(n, [None, ""][n % 2], "en", "site", None) for n in range(40)]
    rows += [(40, generate_prose(random.Random(4)), "en", "site", 1)]
    result = (
        dict(STAGES)[name](spark, make_df(spark, rows, SCHEMA), "")
        .where("doc_id < 40")
        .collect()
    )
    if name == "bpe_encoding":
        assert [(row.ids, row.round_trips) for row in result] == [([], True)] * 40
    elif name == "source_mixing":
        assert {None, ""} == {row.text for row in result} and set(
            map(tuple, result)
        ) < set(rows)
    else:
        assert sorted(result) == rows[:40]
