"""Redact personal data and the terms that could allow re-identification.

Masking an address is not enough if its owner's rare name remains in the text. The protected
entities are the identifiers that a document mentions. A term discloses the fraction

    PMI(entity; term) / IC(entity),  where IC(entity) = -log p(entity),

of an entity's information, with all probabilities estimated over the corpus's distinct texts
(Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization", 2016).
The PMI is smoothed by adding one to the term's document frequency, which down-weights rare pairs
that may co-occur by chance. The implementation uses only DataFrame expressions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depcensus.functions.binding import let
from depcensus.llm.identifiers import find_identifier_spans, normalise_identifier
from depcensus.llm.relations import materialize_lookup_table
from depcensus.llm.spans import gaps, matches, overwrite
from depcensus.operators.layout import computed_once
from depcensus.operators.skew import join_skewed
from depcensus.storage import materialize, materialize_with_metrics

_TERM_PATTERN = r"[\p{L}\p{M}]+"
_REDACTION_PLACEHOLDER = "[REDACTED]"


@dataclass(frozen=True)
class DisclosurePolicy:
    """Settings for detecting and replacing sensitive terms.

    A term co-occurs with an entity if a text contains both, regardless of distance or frequency.
    A term whose disclosure reaches `threshold` is generalised to its first `stem_length` letters,
    or fully redacted if that prefix is itself rare enough to reach the threshold.
    """

    threshold: float = 0.8
    stem_length: int = 2


def find_personal_data(
    documents: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return `doc_id`, `spans` and the sanitised `text` for every input row, regardless of id.

    `spans` lists the matches from `find_identifier_spans`, followed by spans of kind `term`. Each
    span's value is its replacement. Null texts and texts without identifiers have no spans and are
    returned unchanged.
    """
    annotated = _detect_spans(documents.select("doc_id", "text"), policy)
    sanitised = overwrite(F.col("row.text"), F.col("spans"))
    return annotated.select("row.doc_id", "spans", sanitised.alias("text"))


def sanitise(
    documents: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Redact `text` as in `find_personal_data`, preserving all rows and other columns."""
    row = F.col("row").withField("text", overwrite(F.col("row.text"), F.col("spans")))
    return _detect_spans(documents, policy).select(F.inline(F.array(row)))


def _detect_spans(documents: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return (row, spans), pairing each input row with its spans to redact."""
    text = F.col("row.text")
    replacements = F.col("replacements")

    def find_sensitive_terms(gap: Column) -> Column:
        terms = F.transform(
            matches(gap.value, _TERM_PATTERN, "term", gap.start),
            lambda term: term.withField("value", replacements[F.lower(term.value)]),
        )
        return F.filter(terms, lambda term: term.value.isNotNull())

    def build_redaction_spans(identifier_spans: Column) -> Column:
        masks = F.transform(
            identifier_spans,
            lambda span: span.withField(
                "value", F.format_string("[%s]", F.upper(span.kind))
            ),
        )
        terms = F.flatten(
            F.transform(
                gaps(text, F.sort_array(identifier_spans)), find_sensitive_terms
            )
        )
        return F.when(replacements.isNull(), masks).otherwise(F.concat(masks, terms))

    df = documents.select(_text_hash(), F.struct("*").alias("row"))
    df = join_skewed(
        df,
        materialize_lookup_table(_build_replacement_maps(documents, policy)),
        "digest",
        "left",
    )
    spans = let(find_identifier_spans(text), build_redaction_spans).alias("spans")
    return computed_once(df.select("row", spans), "spans")


def _build_replacement_maps(
    documents: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return (digest, replacements), mapping each text's sensitive terms to their replacements."""
    texts = documents.select(_text_hash(), "text")
    copy_counts, metrics = materialize_with_metrics(
        texts.groupBy("digest").agg(F.count("*").alias("copies")), total=F.count("*")
    )
    num_distinct_texts = F.lit(metrics["total"])
    information_content = F.log(num_distinct_texts / F.col("with_entity"))
    disclosure_limit = policy.threshold * information_content

    def is_sensitive(cooccurrence_count: Column) -> Column:
        pmi = F.log(cooccurrence_count / (F.col("with_term") + 1)) + information_content
        return (information_content > 0) & (pmi >= disclosure_limit)

    mentions = materialize(_extract_mentions(texts))
    doc_frequencies = materialize(_document_frequencies(texts, copy_counts))
    terms = join_skewed(
        mentions.select("digest", F.explode("terms").alias("term")),
        doc_frequencies,
        "term",
    )
    # The smaller document frequency bounds the co-occurrence count, so no sensitive pair is pruned.
    candidates = materialize(
        join_skewed(terms, _deduplicate_entities(mentions), "digest").filter(
            is_sensitive(F.least("with_term", "with_entity"))
        )
    )
    sensitive_pairs = (
        candidates.groupBy("entity", "term", "with_entity", "with_term")
        .agg(F.count("*").alias("with_both"))
        .filter(is_sensitive(F.col("with_both")))
    )

    stem = F.substring("term", 1, policy.stem_length).alias("stem")
    stems = doc_frequencies.groupBy(stem).agg(F.max("with_term").alias("with_stem"))
    # A term's own information content is an upper bound on its PMI with any entity.
    stem_is_safe = F.log(num_distinct_texts / F.col("with_stem")) < disclosure_limit
    replacement = F.when(stem_is_safe, F.concat("stem", F.lit("…"))).otherwise(
        _REDACTION_PLACEHOLDER
    )
    pair_replacements = join_skewed(
        sensitive_pairs.select("*", stem), stems, "stem"
    ).select(
        "entity", "term", stem_is_safe.alias("is_mild"), replacement.alias("stand_in")
    )
    return (
        join_skewed(candidates, pair_replacements, ["entity", "term"])
        .groupBy("digest", "term")
        .agg(F.min_by("stand_in", "is_mild").alias("stand_in"))
        .groupBy("digest")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("term", "stand_in"))).alias(
                "replacements"
            )
        )
    )


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Return (digest, entities, terms) for each distinct text that contains an identifier."""
    text = F.col("text")
    entities = F.transform(
        find_identifier_spans(text), lambda span: F.xxhash64(normalise_identifier(span))
    )
    return (
        computed_once(
            texts.withColumn("entities", F.array_distinct(entities)), "entities"
        )
        .filter(F.size("entities") > 0)
        .select("digest", "entities", _distinct_terms(text).alias("terms"))
        .dropDuplicates(["digest"])
    )


def _deduplicate_entities(mentions: DataFrame) -> DataFrame:
    """Return (digest, entity, with_entity), merging entities that occur in exactly the same texts.

    Such entities are disclosed by the same terms, so a long list of addresses only needs to be
    joined to its terms once.
    """
    occurrences = mentions.select("digest", F.explode("entities").alias("identifier"))
    entities = occurrences.groupBy("identifier").agg(
        F.bit_xor("digest").alias("entity"), F.count("*").alias("with_entity")
    )
    return (
        join_skewed(occurrences, entities, "identifier").drop("identifier").distinct()
    )


def _document_frequencies(texts: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Return (term, with_term), counting the distinct texts that contain each term.

    Duplicates are weighted by 1 / `copies` so that each distinct text counts once.
    """
    return (
        join_skewed(
            texts,
            materialize_lookup_table(copy_counts.filter("copies > 1")),
            "digest",
            "left",
        )
        .select("copies", F.explode(_distinct_terms(F.col("text"))).alias("term"))
        .groupBy("term")
        .agg(
            F.round(F.sum(1 / F.coalesce("copies", F.lit(1))))
            .cast("bigint")
            .alias("with_term")
        )
    )


def _text_hash() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit(""))).alias("digest")


def _distinct_terms(text: Column) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(_TERM_PATTERN), 0)
    )
