"""License text detection by diagonal voting, using only built-in Spark functions.

Every normalized word n-gram in a document is hashed and joined to the template positions with the same n-gram.
Each hit votes for a *diagonal*: its document position minus its template position. A verbatim copy puts all its
votes on one diagonal, and each inserted or deleted word shifts subsequent votes to an adjacent diagonal.
Nearby diagonals are merged into a span, which is then verified word by word.

Document text is read once and never shuffled; only the votes are.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    explode,
    explode_outer,
    flatten,
    floor,
    from_json,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cartloom.llm.documents import IDENTITY_COLS, select_identity, repeated
from cartloom.llm.license_templates import TEMPLATES, Template
from cartloom.llm.words import ALNUM_TRANSLATION_TABLE, tokenize_alphanumeric
from cartloom.operators.joins import lookup

# Above this total word count, templates use a shuffle join instead of a broadcast join.
BROADCAST_WORDS = 500_000


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, gram_words: int = 3
) -> DataFrame:
    """Return the identity, ``n_words`` and license ``matches`` (in text order) for each row of ``docs``.

    A match has zero-based ``first_word`` and ``last_word`` positions, the ``template`` index in ``templates``, its
    ``label`` and a ``score``. The score is the number of words covered by shared, in-order n-grams of ``gram_words``
    words, divided by the length of the span or the template, whichever is longer. A template shorter than
    ``gram_words`` is a single n-gram. Exact-match templates are found at every occurrence, including overlaps.

    Null and empty texts have no words and no matches. Duplicate rows and rows with a null id each get a result.
    Texts are never truncated, and matches at the same position are all listed. Empty input returns no rows, and
    other columns are ignored.
    """
    lengths = [
        len(template.text.encode().translate(ALNUM_TRANSLATION_TABLE).split())
        for template in templates
    ]
    if min(lengths, default=0) < 1 or gram_words < 1:
        raise ValueError(
            "A scan needs templates, and a word at least in each template and in each run."
        )
    template_ngrams = _build_template_ngrams(docs.sparkSession, templates, gram_words)
    if sum(lengths) <= BROADCAST_WORDS:
        template_ngrams = broadcast(template_ngrams)

    votes = _generate_votes(
        docs, template_ngrams, sorted({min(length, gram_words) for length in lengths})
    )
    return (
        _merge_adjacent_diagonals(_group_votes_by_diagonal(votes))
        .groupBy(*IDENTITY_COLS)
        .agg(
            F.max("n_words").alias("n_words"),
            F.sum("rows").alias("rows"),
            sort_array(collect_list(_verified_match())).alias("matches"),
        )
        .transform(repeated, "rows")
    )


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[Template], gram_words: int
) -> DataFrame:
    """Return one row per template n-gram with its ``hash``, ``template_place``, ``expected`` words and ``template``."""
    rows = [
        {"number": index, **template._asdict()}
        for index, template in enumerate(templates)
    ]
    template_array = from_json(
        lit(json.dumps(rows)),
        "array<struct<number:long,label:string,text:string,min_score:double>>",
    )
    tokenized = (
        spark.range(1, numPartitions=1)
        .select(inline(template_array))
        .withColumn("words", tokenize_alphanumeric(col("text")))
    )
    length = size("words")
    # With more word insertions or deletions than this, a match could not reach the template's minimum score.
    max_drift = floor(length * (1 - col("min_score")) + 1e-9)
    width = least(length, lit(gram_words))
    expected = F.slice("words", col("template_place") + 1, width)
    return tokenized.withColumn(
        "template_place", explode(sequence(lit(0), length - width))
    ).select(
        xxhash64(expected).alias("hash"),
        "template_place",
        concat_ws(" ", expected).alias("expected"),
        struct(
            "number",
            "label",
            "min_score",
            length.alias("length"),
            width.alias("width"),
            max_drift.alias("drift"),
        ).alias("template"),
    )


def _generate_votes(
    docs: DataFrame, template_ngrams: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Return one row per hit, plus a null-``template`` sentinel per input row to preserve documents with no hits."""
    words, position = col("words"), col("place")

    def get_ngram(width: int) -> list[Column]:
        return [get(words, position + offset) for offset in range(width)]

    def apply_to_ngram(func) -> Column:
        return coalesce(
            *[when(col("width") == width, func(*get_ngram(width))) for width in widths]
        )

    # No n-gram starts after the last word, so that position serves as the input row's sentinel.
    is_sentinel = (position == size(words)) & (col("width") == widths[0])
    doc_ngrams = (
        select_identity(docs, tokenize_alphanumeric(col("text")).alias("words"))
        .withColumn("place", explode_outer(sequence(lit(0), size(words))))
        .withColumn("width", explode(lit(list(widths))))
        .filter((position + col("width") <= size(words)) | is_sentinel)
        .withColumn("hash", when(~is_sentinel, apply_to_ngram(xxhash64)))
    )
    return (
        lookup(doc_ngrams, template_ngrams, "hash")
        .filter(col("template").isNotNull() | is_sentinel)
        .select(
            *IDENTITY_COLS,
            size(words).cast("long").alias("n_words"),
            "template",
            "place",
            "template_place",
            "expected",
            apply_to_ngram(lambda *ngram_words: concat_ws(" ", *ngram_words)).alias(
                "found"
            ),
        )
    )


def _group_votes_by_diagonal(votes: DataFrame) -> DataFrame:
    """Collect ``votes`` by document, template and diagonal, with at most one vote per template n-gram."""
    diagonal = (col("place") - col("template_place")).alias("diagonal")
    return votes.groupBy(*IDENTITY_COLS, "n_words", "template", diagonal).agg(
        collect_set(struct("place", "template_place", "found", "expected")).alias(
            "votes"
        ),
        count_if(col("template").isNull()).alias("rows"),
    )


def _merge_adjacent_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge ``votes`` into spans, starting a new span when the gap between diagonals exceeds the template's drift."""
    window = Window.partitionBy(*IDENTITY_COLS).orderBy("template.number", "diagonal")
    continues_span = (col("template.number") == lag("template.number").over(window)) & (
        col("diagonal") - lag("diagonal").over(window) <= col("template.drift")
    )
    return (
        diagonals.withColumn("opens", ~coalesce(continues_span, lit(False)))
        .withColumn("span", count_if("opens").over(window))
        .groupBy(*IDENTITY_COLS, "n_words", "template", "span")
        .agg(
            sort_array(flatten(collect_list("votes"))).alias("votes"),
            F.sum("rows").alias("rows"),
        )
    )


def _verified_match() -> Column:
    """Build a match struct from a span's votes, or null if the span fails verification.

    A vote counts only if its words equal the template's and its position advances in both document and template.
    """
    template = col("template")

    def make_state(
        start: Column, position: Column, template_position: Column, shared_words: Column
    ) -> Column:
        names = ("first", "place", "template_place", "shared")
        fields = zip((start, position, template_position, shared_words), names)
        return struct(*[value.cast("int").alias(name) for value, name in fields])

    def merge_vote(acc: Column, vote: Column) -> Column:
        deltas = [vote[name] - acc[name] for name in ("place", "template_place")]
        added_words = least(*deltas, template["width"])
        start = coalesce(acc["first"], vote["place"])
        updated = make_state(
            start, vote["place"], vote["template_place"], acc["shared"] + added_words
        )
        return when(
            (vote["found"] == vote["expected"]) & (added_words > 0), updated
        ).otherwise(acc)

    def finalize_match(acc: Column) -> Column:
        last_word = acc["place"] + template["width"] - 1
        score = acc["shared"] / greatest(
            last_word - acc["first"] + 1, template["length"]
        )
        match = struct(
            acc["first"].cast("long").alias("first_word"),
            last_word.cast("long").alias("last_word"),
            template["number"].alias("template"),
            template["label"].alias("label"),
            score.alias("score"),
        )
        return when((acc["shared"] > 0) & (score >= template["min_score"]), match)

    null = lit(None)
    return aggregate(
        "votes", make_state(null, null, null, lit(0)), merge_vote, finalize_match
    )
