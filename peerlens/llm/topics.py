"""Topic clustering for unlabelled corpora, trained on all documents in pure Spark SQL.

Each document is represented by its keywords (its most frequent long words) and clustered with spherical k-means.
Languages share few words, so clustering a whole corpus would only separate it by language. Each language therefore
has its own topics, numbered by size. Keywords are feature-hashed together with the language into one fixed-size table.
Only that table is broadcast, regardless of the number of languages and words.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.functions.expressions import literal, aliased_columns
from peerlens.llm.frames import (
    compute_once,
    exclude_columns,
    quoted,
    unique_column_name,
    store,
    workspace,
)

# Centroid weights are fixed-point integers at this scale, so that scores do not depend on summation order.
WEIGHT_SCALE = 100_000


@dataclass(frozen=True)
class ClusteringConfig:
    """Settings for up to `n_topics` per language, from each document's top `n_keywords` of at least `min_letters`."""

    n_topics: int = 8
    n_keywords: int = 16
    min_letters: int = 5
    n_slots: int = 1 << 14
    passes: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(
                self.n_topics,
                self.n_keywords,
                self.min_letters,
                self.n_slots,
                self.passes,
            )
            < 1
        ):
            raise ValueError(
                "Topics, keywords, letters, slots and passes must each be at least 1."
            )


def with_topics(
    docs: DataFrame,
    config: ClusteringConfig = ClusteringConfig(),
    text_col: str = "text",
    within: Sequence[str] = ("lang",),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add a `topic` column. Topics are numbered by descending size in each group defined by the `within` columns.

    The input is read once and its `keep` columns (all by default) are materialized, so omit the text if not needed.

    The result depends on the rows and the seed, not on row order or partitioning. Keyword frequency ties go to the
    higher hash slot, and similarity ties go to the larger topic. A text that is null, empty or without long words gets
    topic 0. Long texts are not truncated, and null is treated as a regular value in `within`. Duplicate rows are all
    counted and get the same topic. Empty input gives an empty result. An existing `topic` column is replaced.
    """
    text = quoted(text_col)
    group_sql = f"xxhash64({', '.join([str(config.seed), *map(quoted, within)])})"
    keywords = unique_column_name(docs, "keywords")
    key_col = unique_column_name(docs, "group_key")
    passthrough_cols = list(
        map(quoted, exclude_columns(docs.columns if keep is None else keep, ["topic"]))
    )
    featurized = _with_keywords(docs, keywords, text, group_sql, config)
    featurized = store(
        featurized.select(
            *passthrough_cols, keywords, *aliased_columns(**{key_col: group_sql})
        )
    )
    with workspace() as store_result:
        points = store(
            featurized.select(*aliased_columns(group_key=key_col, keywords=keywords))
        )
        assigned = points.select(
            "*",
            *aliased_columns(topic=f"int(pmod(xxhash64(keywords), {config.n_topics}))"),
        )
        for _ in range(config.passes - 1):
            assigned = _assign_nearest_centroid(
                points, "keywords", store(_compute_centroids(assigned, config)), config
            )
        centroids = store_result(_compute_centroids(assigned, config))
    return _assign_nearest_centroid(
        featurized.drop(key_col), keywords, centroids, config
    ).drop(keywords)


def _with_keywords(
    docs: DataFrame, name: str, text: str, group_sql: str, config: ClusteringConfig
) -> DataFrame:
    """Add each row's keyword hash slots. Repeated words are counted as runs in a sorted array to avoid a shuffle."""
    key, slots, repeats, ends = (
        unique_column_name(docs, base)
        for base in ("group_key", "slots", "repeats", "run_ends")
    )
    n_slots = config.n_slots
    word_pattern = literal(rf"\p{{L}}{{{config.min_letters},}}+")
    words_sql = f"regexp_extract_all(nvl({text}, ''), {word_pattern}, 0)"
    # Each column is referenced more than once, so the optimizer keeps it in its own projection, which gets codegen.
    projections = {
        slots: f"sort_array(transform({words_sql}, word -> nvl(pmod(hash(word, {key}), {n_slots}), 0)))",
        repeats: f"filter({slots}, (slot, i) -> slot <=> get({slots}, i + 1))",
        ends: f"array_remove(transform({repeats}, (slot, i) -> if(slot <=> get({repeats}, i + 1), 0, i + 1)), 0)",
    }
    counts_sql = f"transform({ends}, (stop, i) -> (stop - nvl(get({ends}, i - 1), 0)) * {n_slots}L + {repeats}[stop - 1])"
    ranked_sql = f"array_union(transform(sort_array({counts_sql}, false), x -> int(x % {n_slots})), reverse({slots}))"
    rows = compute_once(docs, **{key: group_sql})
    for column, sql in projections.items():
        rows = rows.selectExpr("*", f"{sql} AS {column}")
    return rows.select(
        *map(quoted, docs.columns),
        *aliased_columns(**{name: f"slice({ranked_sql}, 1, {config.n_keywords})"}),
    )


def _compute_centroids(assigned: DataFrame, config: ClusteringConfig) -> DataFrame:
    """Return each used `slot` with its `weights`: its component in the L2-normalized sum of each topic's points."""
    exploded = assigned.selectExpr("group_key", "topic", "explode(keywords) AS slot")
    counts = store(
        exploded.groupBy("group_key", "topic", "slot").agg(
            *aliased_columns(n="count(*)")
        )
    )
    totals = counts.groupBy("group_key", "topic").agg(
        *aliased_columns(size="sum(n)", length="sqrt(sum(pow(n, 2)))")
    )
    rank_sql = (
        "row_number() OVER (PARTITION BY group_key ORDER BY size DESC, topic) - 1"
    )
    ranked = counts.join(
        totals.select("*", *aliased_columns(number=rank_sql)), ["group_key", "topic"]
    )
    weight_exprs = (
        f"sum(if(number = {i}, bigint({WEIGHT_SCALE} * n / length), 0))"
        for i in range(config.n_topics)
    )
    return ranked.groupBy("slot").agg(
        *aliased_columns(weights=f"array({', '.join(weight_exprs)})")
    )


def _assign_nearest_centroid(
    rows: DataFrame, keywords: str, centroids: DataFrame, config: ClusteringConfig
) -> DataFrame:
    """Add the `topic` whose centroid has the highest total weight over the slots in the `keywords` column.

    Each keyword is one lookup in the same broadcast table of at most `n_slots` rows, so no row is exploded or shuffled.
    Several topics' weights are bit-packed into one long, in fields wide enough for any score, and summed at once.
    """
    (max_weight,) = centroids.selectExpr("greatest(max(array_max(weights)), 1)").first()
    n_topics = config.n_topics
    bits = (config.n_keywords * max_weight).bit_length()
    batches = {
        unique_column_name(rows, f"sums_{batch[0]}"): batch
        for batch in batched(range(n_topics), 63 // bits)
    }
    slot_col = unique_column_name(rows, "slot")
    weight_cols = {acc: unique_column_name(rows, f"more_{acc}") for acc in batches}
    packed = (
        " + ".join(f"(weights[{topic}] << {bits * i})" for i, topic in enumerate(batch))
        for batch in batches.values()
    )
    lookup = (
        centroids.selectExpr("slot", *packed)
        .toDF(slot_col, *weight_cols.values())
        .hint("broadcast")
    )
    input_cols = list(map(quoted, rows.columns))
    scored = rows.selectExpr("*", *(f"0L AS {acc}" for acc in batches))
    for position in range(config.n_keywords):
        joined = scored.join(
            lookup, F.expr(f"{slot_col} = get({keywords}, {position})"), "left"
        )
        scored = joined.selectExpr(
            *input_cols,
            *(
                f"{acc} + nvl({weight}, 0) AS {acc}"
                for acc, weight in weight_cols.items()
            ),
        )
    sort_keys = ", ".join(
        f"(({acc} >> {bits * i}) & {(1 << bits) - 1}L) * {n_topics} + {n_topics - 1 - topic}"
        for acc, batch in batches.items()
        for i, topic in enumerate(batch)
    )
    return scored.selectExpr(
        *input_cols,
        f"int({n_topics - 1} - greatest(0L, {sort_keys}) % {n_topics}) AS topic",
    )
