"""Match questions to relevant catalog columns.

Questions are never cross-joined with their dataset's columns. The catalog is converted to inverted
indexes, and each type of evidence comes from an equi-join with one of them, so cost scales with the number
of matches. Questions are deduplicated by wording before matching. Wordings and indexes are co-partitioned
by dataset tile, which avoids shuffling each wording's many terms and candidates.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    desc_nulls_first,
    explode,
    first,
    flatten,
    get,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    nvl,
    posexplode_outer,
    row_number,
    sort_array,
    sqrt,
    struct,
    transform,
    translate,
    when,
)

from tablewright.functions.core import evaluate_once, string_array_literal
from tablewright.functions.text import contains_any, fenced, lower_or_empty, words
from tablewright.operators.catalog.entries import ENTRY_KEY, collect_ordered
from tablewright.operators.catalog.relationships import (
    explode_entry_keywords,
    meaning_word_anchors,
    index_meanings_by_word,
)
from tablewright.operators.questions import phrases
from tablewright.operators.questions.terms import (
    count_terms,
    compute_tfidf,
    compute_tfidf_in_tiles,
)
from tablewright.operators.relational.joins import join_per_key
from tablewright.operators.relational.substrings import (
    precompute_common_word_anchors,
    substring_join,
    get_distinct_anchors,
    with_anchors,
)
from tablewright.operators.relational.tiles import TILE_COL, Tiling, tile_key
from tablewright.session import (
    repartition_by_keys,
    run_concurrently,
    materialize,
    repartition_small_scan,
)
from tablewright.sources.outputs import OutputFolder

MIN_SIMILARITY = 0.1
RELATED_SCORE = 0.5
MAX_ASKERS_IN_TILE = 1 << 18

WORDING_KEY = ["wording_id", TILE_COL, "dataset_name"]

# WORDING_KEY reordered to cluster each dataset's wordings, so their entry arrays compress well.
_TILE_JOIN_KEY = [TILE_COL, "wording_id", "dataset_name"]

# Catalog entry columns shared by all indexes.
_ENTRY_COLS = ["column_name", "ordinal", "stype"]
_INDEXED_COLS = [
    "dataset_name",
    *_ENTRY_COLS,
    "description",
    "business_meaning",
    "categories",
]
_MENTION_FLAGS = ["is_entity", "is_metric", "is_dimension"]
_EVIDENCE_FIELDS = dict.fromkeys(_MENTION_FLAGS, "boolean") | {
    "similarity": "double",
    "rule_score": "double",
}


@dataclass(frozen=True)
class IntentRule:
    """Scores columns that meet all the given conditions as relevant to questions with this intent."""

    intent: str
    score: float
    name_contains: tuple[str, ...] = ()
    stype: str | None = None
    meaning_contains: tuple[str, ...] = ()

    def applies(self) -> Column:
        condition = col("stype") == self.stype if self.stype else lit(True)
        for field, substrings in (
            ("column_name", self.name_contains),
            ("business_meaning", self.meaning_contains),
        ):
            condition = (
                condition & contains_any(lower_or_empty(field), substrings)
                if substrings
                else condition
            )
        return condition


# For each intent, the first matching rule determines the score.
INTENT_RULES = (
    IntentRule("aggregation", 0.8, name_contains=("id", "timestamp", "date")),
    IntentRule("aggregation", 0.6, stype="numerical"),
    IntentRule(
        "comparison", 0.7, stype="categorical", meaning_contains=("demographic",)
    ),
    IntentRule("trend", 0.9, name_contains=("date", "time")),
    IntentRule("trend", 0.9, stype="timestamp"),
)


@dataclass(frozen=True)
class Wordings:
    """Questions and their ``distinct`` wordings (``WORDING_KEY``, lowercased ``text`` and ``intent``).

    ``askers`` holds the question count per wording. The tile is derived from the text, so a question can be assigned
    to its wording's tile without a join.
    """

    questions: DataFrame
    distinct: DataFrame
    tiling: Tiling
    askers: DataFrame

    @classmethod
    def of(
        cls,
        questions: DataFrame,
        keywords: Mapping[str, Sequence[str]] = phrases.INTENT_KEYWORDS,
    ) -> "Wordings":
        grouped = questions.groupBy(
            "dataset_name", lower_or_empty("question_text").alias("text")
        )
        tiling = Tiling.of(questions, "dataset_name", "text")
        distinct = tiling.with_tile(
            grouped.agg(
                F.min("question_id").alias("wording_id"), count("*").alias("askers")
            )
        )
        intent = phrases.classify_intent(col("text"), keywords)["intent"]
        materialized = materialize(distinct.withColumn("intent", intent))
        return cls(
            questions,
            materialized.drop("askers"),
            tiling,
            materialized.select("askers"),
        )

    def placed(self) -> DataFrame:
        """Return the distinct wordings, partitioned by tile."""
        return self.tiling.place_once(self.distinct)

    def fenced(self) -> DataFrame:
        """Return the tile-partitioned wordings with text normalized for whole-word matching."""
        return self.placed().withColumn("text", fenced(col("text")))

    def for_each_question(
        self, wording_results: DataFrame, placed: bool = False
    ) -> DataFrame:
        """Join per-wording results back to the deduplicated questions.

        If ``placed`` is set, the results are already partitioned by tile and only the questions are shuffled. If a wording
        has too many questions for one task, fall back to a shuffle join so Spark can split the skewed key.
        """
        tiling = self.tiling
        text = lower_or_empty("question_text")
        if (
            placed
            and self.askers.filter(col("askers") > MAX_ASKERS_IN_TILE).count() == 0
        ):
            questions = (
                tiling.place(self.questions.withColumn("text", text))
                .drop("text")
                .distinct()
            )
            wording_ids = self.placed().select(*WORDING_KEY, "text")
            keyed_questions = tiling.attach(
                questions.withColumn("text", text), wording_ids, ["text"], "inner"
            ).drop("text")
            return tiling.attach(
                keyed_questions, wording_results, ["wording_id"], "inner"
            ).drop("wording_id", TILE_COL)
        questions = self.questions.distinct().withColumn("text", text)
        wording_ids = self.distinct.select(*WORDING_KEY, "text")
        keyed_questions = join_per_key(
            questions, wording_ids, ["dataset_name", "text"], "inner"
        ).drop("text")
        return join_per_key(
            keyed_questions, wording_results, WORDING_KEY, "inner"
        ).drop("wording_id", TILE_COL)


@dataclass(frozen=True)
class CatalogIndex:
    """Inverted indexes over the catalog.

    An entry is much smaller than the index rows it produces, so the entries of the queried datasets are shuffled to
    the wordings' tiles once and indexed there.

    By default, a question mentions a column if it contains any word of the column's description as a substring,
    even "in" within "income". With ``whole_words``, only whole words match and stop words are ignored.

    If ``folder`` is set, the full indexes are persisted there and reused by later runs. The folder must be
    specific to this catalog and these settings.
    """

    catalog: DataFrame
    stop_words: Sequence[str] = ()
    intent_rules: Sequence[IntentRule] = INTENT_RULES
    metric_keywords: Sequence[str] = phrases.METRIC_KEYWORDS
    whole_words: bool = False
    folder: OutputFolder | None = None

    def _kept(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if self.folder is None:
            return materialize(build())
        if not self.folder.finished(name):
            self.folder.write_table(name, build())
        return self.folder.read_table(name)

    def _needles(self, texts: Column) -> Column:
        if not self.whole_words:
            return texts
        return array_except(
            transform(texts, fenced),
            string_array_literal([" ", *[f" {word} " for word in self.stop_words]]),
        )

    def entries_for(self, wordings: Wordings) -> DataFrame:
        """Replicate each dataset's catalog entries to every tile that holds its wordings."""
        return wordings.tiling.share_once(self.catalog.select(*_INDEXED_COLS))

    def _mentions_of(self, entries: DataFrame) -> DataFrame:
        name = lower("column_name")
        name_variants = (
            array(name, translate(name, "_", " ")) if self.whole_words else array(name)
        )
        categories = transform(
            coalesce("categories", string_array_literal()), lambda value: lower(value)
        )
        is_categorical = col("stype") == "categorical"
        # Keywords never contain a newline, so a match cannot span the two fields.
        combined_text = lower(concat_ws("\n", "description", "business_meaning"))
        needles = {
            "is_entity": self._needles(
                concat(name_variants, words(lower_or_empty("description")))
            ),
            "is_metric": self._needles(
                phrases.find_phrases(col("prose"), self.metric_keywords)
            ),
            "is_dimension": when(
                is_categorical, self._needles(concat(name_variants, categories))
            ).otherwise(string_array_literal()),
        }
        return with_anchors(
            entries.withColumn("prose", evaluate_once(combined_text))
            .withColumns(needles)
            .withColumn("needle", explode(array_distinct(concat(*needles))))
            .withColumns(
                {
                    flag: array_contains(flag, col("needle")).eqNullSafe(True)
                    for flag in needles
                }
            )
            .select(
                *tile_key(entries), "dataset_name", "needle", *_ENTRY_COLS, *needles
            )
        )

    @cached_property
    def mentions(self) -> DataFrame:
        """Search strings that identify a mention of each entry as an entity, metric or dimension."""
        return self._kept(
            "mentions",
            lambda: self._mentions_of(repartition_by_keys(self.catalog, *ENTRY_KEY)),
        )

    def mentions_for(self, wordings: Wordings) -> DataFrame:
        """Return the ``mentions`` index to join with the given wordings."""
        return (
            self.mentions
            if self.folder
            else self._mentions_of(self.entries_for(wordings))
        )

    @cached_property
    def mention_anchors(self) -> DataFrame:
        """Distinct anchors in the ``mentions`` index."""
        return get_distinct_anchors(
            self.mentions
            if self.folder
            else self._mentions_of(
                repartition_small_scan(self.catalog.select(*_INDEXED_COLS))
            )
        )

    @cached_property
    def terms(self) -> DataFrame:
        """TF-IDF weights for each entry."""
        return self._kept(
            "terms",
            lambda: compute_tfidf(self.catalog, self.stop_words).drop("term_count"),
        )

    def terms_for(self, wordings: Wordings) -> DataFrame:
        """Return the ``terms`` index to join with the given wordings."""
        if self.folder:
            return self.terms
        return compute_tfidf_in_tiles(self.entries_for(wordings), self.stop_words).drop(
            "term_count"
        )

    def _rules_of(self, entries: DataFrame) -> DataFrame:
        scores_by_intent = defaultdict(list)
        for rule in self.intent_rules:
            scores_by_intent[rule.intent].append(when(rule.applies(), rule.score))
        scores = [
            struct(lit(intent), coalesce(*rule_scores))
            for intent, rule_scores in scores_by_intent.items()
        ]
        exploded_scores = inline(
            array(*scores).cast("array<struct<intent:string,rule_score:double>>")
        )
        return entries.select(
            *tile_key(entries), "dataset_name", *_ENTRY_COLS, exploded_scores
        ).filter(isnotnull("rule_score"))

    @cached_property
    def rules(self) -> DataFrame:
        """Entries that match each intent's rules, with their ``rule_score``."""
        return self._kept("rules", lambda: self._rules_of(self.catalog))

    def rules_for(self, wordings: Wordings) -> DataFrame:
        """Return the ``rules`` index to join with the given wordings."""
        return self.rules if self.folder else self._rules_of(self.entries_for(wordings))

    @cached_property
    def own_words(self) -> DataFrame:
        """Keywords (the longer words) from each entry's business meaning."""
        return self._kept("own_words", lambda: explode_entry_keywords(self.catalog))

    def own_words_for(self, wordings: Wordings) -> DataFrame:
        """Return the ``own_words`` index to join with the given wordings."""
        return (
            self.own_words
            if self.folder
            else explode_entry_keywords(self.entries_for(wordings))
        )

    @cached_property
    def meanings(self) -> DataFrame:
        """Inverted index from each dataset's keywords to the entries whose business meaning contains them."""

        def build() -> DataFrame:
            tiling = Tiling.of(self.catalog, "dataset_name", "column_name")
            return _with_entry_fields(
                index_meanings_by_word(self.catalog, tiling), tiling.place(self.catalog)
            ).drop(TILE_COL)

        return self._kept("meanings", build)

    @cached_property
    def _meaning_word_anchors(self) -> DataFrame:
        return meaning_word_anchors(self.catalog)

    def meanings_for(self, wordings: Wordings) -> DataFrame:
        """Return the ``meanings`` index to join with the given wordings."""
        if self.folder:
            return self.meanings
        entries = self.entries_for(wordings)
        return _with_entry_fields(
            index_meanings_by_word(
                entries, wordings.tiling, self._meaning_word_anchors
            ),
            entries,
        )


def _with_entry_fields(matches: DataFrame, entries: DataFrame) -> DataFrame:
    """Join ``_ENTRY_COLS`` onto matches by column name. Both inputs must be partitioned by tile."""
    entry_fields = entries.select(TILE_COL, "dataset_name", *_ENTRY_COLS).hint("merge")
    return matches.join(entry_fields, ["column_name", TILE_COL, "dataset_name"])


def _match_whole_words(wordings: Wordings, needles: DataFrame) -> DataFrame:
    """Join each wording to the space-delimited search strings it contains as whole words."""
    return substring_join(
        wordings.fenced(),
        needles,
        "dataset_name",
        "wording_id",
        wordings.tiling,
        whole_words=True,
    )


def explicit_columns(wordings: Wordings, index: CatalogIndex) -> DataFrame:
    """Return the entries each wording mentions explicitly, with a flag per mention type."""
    mentions = index.mentions_for(wordings)
    if index.whole_words:
        matches = _match_whole_words(wordings, mentions)
    else:
        common_anchors = precompute_common_word_anchors(
            wordings.distinct, index.mention_anchors
        )
        matches = substring_join(
            wordings.placed(),
            mentions,
            "dataset_name",
            "wording_id",
            wordings.tiling,
            common_anchors,
        )
    return matches.groupBy(*WORDING_KEY, *_ENTRY_COLS).agg(
        *[bool_or(flag).alias(flag) for flag in _MENTION_FLAGS]
    )


def extract_question_contexts(wordings: Wordings, index: CatalogIndex) -> DataFrame:
    """Extract each wording's intent, mentioned columns by type, time phrases and compared groups."""
    flags_by_name = dict(
        zip(("entities", "metrics", "dimensions"), _MENTION_FLAGS, strict=True)
    )
    agg_exprs = [
        collect_ordered(when(col(flag), col("column_name"))).alias(name)
        for name, flag in flags_by_name.items()
    ]
    mentions = explicit_columns(wordings, index).groupBy(*WORDING_KEY).agg(*agg_exprs)
    return wordings.distinct.join(mentions, WORDING_KEY, "left").select(
        *WORDING_KEY,
        "intent",
        *[coalesce(name, string_array_literal()).alias(name) for name in flags_by_name],
        phrases.find_phrases(col("text"), phrases.TIME_PHRASES).alias("time_phrases"),
        phrases.compared_groups(col("text")).alias("compared_groups"),
    )


def find_mentioned_categories(wordings: Wordings, catalog: DataFrame) -> DataFrame:
    """Find the catalog categories each wording contains as whole words, for use in an ``IN`` filter.

    Categories are indexed per tile. Entries are replicated to the wordings' tiles unless they already have ``TILE_COL``.
    """
    entries = catalog if TILE_COL in catalog.columns else wordings.tiling.share(catalog)
    needles = (
        entries.filter(col("stype") == "categorical")
        .select(
            TILE_COL,
            *ENTRY_KEY,
            "ordinal",
            explode(array_distinct("categories")).alias("category"),
        )
        .withColumn("needle", fenced(lower("category")))
        .filter(col("needle") != " ")
    )
    return _match_whole_words(wordings, with_anchors(needles)).drop("needle")


def count_query_terms(wordings: Wordings, stop_words: Sequence[str]) -> DataFrame:
    """Return the term counts for each wording."""
    return count_terms(wordings.placed(), WORDING_KEY, col("text"), stop_words)


def compute_cosine_matches(
    term_matches: DataFrame, query_key: Sequence[str]
) -> DataFrame:
    """Return similar entries per ``query_key``, given query terms joined to all their postings in one dataset."""
    query_weight = col("term_count") * col("idf")
    # The join repeats a term once per entry containing it, so divide by document frequency to count it once in the norm.
    query_norm = sqrt(
        F.sum(query_weight * query_weight / col("holders")).over(
            Window.partitionBy(*query_key)
        )
    )
    return (
        term_matches.withColumn("product", query_weight / query_norm * col("weight"))
        .groupBy(*query_key, *_ENTRY_COLS)
        .agg(least(F.sum("product"), lit(1.0)).alias("similarity"))
        .filter(col("similarity") > MIN_SIMILARITY)
    )


def find_similar_columns(wordings: Wordings, index: CatalogIndex) -> DataFrame:
    """Find the entries whose TF-IDF cosine ``similarity`` to each wording exceeds ``MIN_SIMILARITY``."""
    term_matches = wordings.tiling.join(
        count_query_terms(wordings, index.stop_words),
        index.terms_for(wordings),
        ["term"],
    )
    return compute_cosine_matches(term_matches, WORDING_KEY)


def _build_evidence_struct(*populated_fields: str) -> Column:
    """Build a struct of the entry columns and ``_EVIDENCE_FIELDS``, with nulls for evidence not in ``populated_fields``."""
    fields = [
        name if name in populated_fields else lit(None).cast(ddl).alias(name)
        for name, ddl in _EVIDENCE_FIELDS.items()
    ]
    return struct(*_ENTRY_COLS, *fields)


def _with_related_entries(
    explicit: DataFrame, entry_keywords: DataFrame, meanings: DataFrame, tiling: Tiling
) -> DataFrame:
    """Collect each wording's mentioned entries, and those related to them by business meaning, into ``linked``."""

    def is_not_redundant(entry: Column, pos: Column) -> Column:
        # An entry that is both related and mentioned sorts with the related copy directly first. Keep only the mention.
        current_key, next_key = [
            struct(*[item[name] for name in _ENTRY_COLS])
            for item in (entry, get("linked", pos + 1))
        ]
        return entry["is_entity"].isNotNull() | ~current_key.eqNullSafe(next_key)

    # Attach the mentions to each wording's first keyword row to avoid materializing or recomputing them.
    wording_keywords = (
        tiling.join(explicit, entry_keywords, ["column_name"], "left")
        .groupBy(*WORDING_KEY)
        .agg(
            collect_set(_build_evidence_struct(*_MENTION_FLAGS)).alias("mentioned"),
            collect_set("word").alias("words"),
        )
        .select(
            *WORDING_KEY, "mentioned", posexplode_outer("words").alias("at", "word")
        )
        .select(
            *WORDING_KEY,
            "word",
            when(nvl("at", lit(0)) == 0, col("mentioned")).alias("mentioned"),
        )
    )
    related_entries = collect_set(
        when(isnotnull("column_name"), _build_evidence_struct())
    )
    return (
        tiling.join(wording_keywords, meanings, ["word"], "left")
        .groupBy(*_TILE_JOIN_KEY)
        .agg(
            sort_array(
                concat(first("mentioned", ignorenulls=True), related_entries)
            ).alias("linked")
        )
        .withColumn("linked", F.filter("linked", is_not_redundant))
    )


def _combine_evidence(wordings: Wordings, index: CatalogIndex) -> DataFrame:
    """Return one row per wording, entry and evidence type, partitioned by the wording's tile.

    Each type is collected into one array per wording and then joined. A union would make Spark shuffle a row per candidate.
    """
    tiling = wordings.tiling
    intents = wordings.placed().select(*WORDING_KEY, "intent")
    explicit, similar, rule_matches, entry_keywords, meanings = run_concurrently(
        intents.sparkSession,
        lambda: explicit_columns(wordings, index),
        lambda: find_similar_columns(wordings, index),
        lambda: tiling.join(intents, index.rules_for(wordings), ["intent"], "left"),
        lambda: index.own_words_for(wordings),
        lambda: index.meanings_for(wordings),
    )

    def collect_evidence(matches: DataFrame, score_col: str) -> DataFrame:
        entries = collect_list(
            when(isnotnull(score_col), _build_evidence_struct(score_col))
        )
        return matches.groupBy(*_TILE_JOIN_KEY).agg(entries.alias(score_col))

    combined = collect_evidence(rule_matches, "rule_score")
    for evidence in (
        collect_evidence(similar, "similarity"),
        _with_related_entries(explicit, entry_keywords, meanings, tiling),
    ):
        # Repartition to force a stage boundary, so no task holds the sort buffers of all searches at once.
        combined = tiling.attach(combined, tiling.place(evidence), ["wording_id"])
    evidence_arrays = array_compact(array("linked", "similarity", "rule_score"))
    return combined.select(*WORDING_KEY, inline(flatten(evidence_arrays)))


def rank_relevant_columns(wordings: Wordings, index: CatalogIndex) -> DataFrame:
    """Return each wording's relevant entries with ``source``, ``score``, ``relevance_rank`` and mention flags.

    Evidence takes precedence in this order: explicit mention, similarity, intent rule, then a business
    meaning shared with a mentioned column. There is at most one row per wording and column of its
    table. ``predicted_rank`` ranks only unmentioned entries and is 0 for mentioned ones.
    """
    scores = {
        "explicit": when(col("is_entity").isNotNull(), 1.0),
        "semantic_similarity": col("similarity"),
        "business_rules": col("rule_score"),
        "metadata_relationships": lit(RELATED_SCORE),
    }
    source = coalesce(
        *[when(score.isNotNull(), name) for name, score in scores.items()]
    )
    # Round similarities so floating-point noise doesn't affect the ranking. Ties are broken by catalog order.
    strength = when(isnull("is_entity"), coalesce(F.round("similarity", 9), "score"))
    rank_window = Window.partitionBy(*WORDING_KEY).orderBy(
        desc_nulls_first("strength"), "ordinal", "column_name"
    )
    predicted_rank = count("strength").over(
        rank_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        _combine_evidence(wordings, index)
        .groupBy(*WORDING_KEY, *_ENTRY_COLS)
        .agg(
            *[
                F.max(name).alias(name)
                for name in (*_MENTION_FLAGS, "similarity", "rule_score")
            ]
        )
        .withColumn("score", coalesce(*scores.values()))
        .withColumn("strength", strength)
        .withColumns(
            {
                "relevance_rank": row_number().over(rank_window),
                "predicted_rank": predicted_rank,
            }
        )
        .withColumn("source", source)
    )
