"""Detect license notices with a paragraph classifier and confirm them by template matching.

A multinomial logistic regression over word unigrams and bigrams predicts each paragraph's license
family, or `unknown`. The weights fit in a small table, so scoring is a join and an aggregation,
with no Python UDFs.
"""

import json
import random
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depcensus.functions.binding import let
from depcensus.llm.license_notices import (
    FUNCTION_WORDS,
    GRANT_TEMPLATES,
    HARD_NEGATIVES,
    LICENSE_NAMES,
    LICENSE_PHRASES,
)
from depcensus.llm.relations import locator, hash_bucket
from depcensus.operators.layout import computed_once
from depcensus.operators.skew import join_skewed
from depcensus.storage import materialize, materialize_with_metrics

CLASSES = ("unknown", *sorted({*LICENSE_NAMES, *LICENSE_PHRASES}))

# Minimum fraction of a template's n-grams that a paragraph must contain to confirm a prediction.
MIN_COVERAGE = 0.9
# Split after blank or sentence-ending lines only; other newlines may just be line wrapping.
PARAGRAPH_BREAK = r"(?<=[.!?\n])[ \t\r]*+\n"

_EXAMPLES_PER_FAMILY = 160
# Calibration grid: a temperature that scales all logits, and an offset for the `unknown` logit.
_TEMPERATURES = (0.4, 0.55, 0.75, 1.0, 1.5, 2.0)
_UNKNOWN_SHIFTS = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)


@dataclass(frozen=True)
class LicenseClassifier:
    """A linear model over `CLASSES`. Each logit is an intercept plus the matched n-gram weights."""

    weights: dict[str, list[float]]
    intercepts: list[float]
    templates: dict[str, list[list[str]]]

    def log_odds(self, paragraphs: DataFrame) -> DataFrame:
        """Deduplicate rows and add `logits`, dropping rows with no known n-gram in `grams`."""
        weights_df = _literal_dataframe(
            paragraphs.sparkSession,
            [
                {"gram": ngram, "weights": weights}
                for ngram, weights in self.weights.items()
            ],
            "gram string, weights array<double>",
        )
        logits = [
            F.sum(F.col("weights")[i]) + intercept
            for i, intercept in enumerate(self.intercepts)
        ]
        return (
            paragraphs.distinct()
            .withColumn("gram", F.explode("grams"))
            .join(F.broadcast(weights_df), "gram")
            .groupBy(paragraphs.columns)
            .agg(F.array(*logits).alias("logits"))
        )


def fit_license_classifier(
    documents: DataFrame, max_paragraphs: int = 1_000
) -> LicenseClassifier:
    """Train on synthetic notices, with up to `max_paragraphs` corpus paragraphs as negatives.

    Notices are also mixed into those paragraphs so that common corpus words carry no weight.
    20% of the examples are held out for probability calibration.
    """
    spark = documents.sparkSession
    notices = {
        family: [
            template.format(name)
            for name in LICENSE_NAMES.get(family, ())
            for template in GRANT_TEMPLATES
        ]
        + [*LICENSE_PHRASES.get(family, ())] * len(GRANT_TEMPLATES)
        for family in CLASSES[1:]
    }
    notices = _texts_to_ngrams(spark, notices | {"unknown": HARD_NEGATIVES})
    templates = _texts_to_ngrams(
        spark,
        {f: LICENSE_NAMES.get(f, ()) + LICENSE_PHRASES.get(f, ()) for f in CLASSES[1:]},
    )
    vocabulary = sorted(
        {ngram for texts in notices.values() for text in texts for ngram in text}
    )
    background = _sample_background(documents, vocabulary, templates, max_paragraphs)

    schema = "number int, label int, grams array<string>"
    examples = materialize(
        _literal_dataframe(spark, _generate_examples(notices, background), schema)
    )
    is_held_out = hash_bucket("number", 5) == 0
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    )
    model = LogisticRegression(family="multinomial", regParam=0.002, maxIter=30).fit(
        vectorizer.transform(examples.filter(~is_held_out))
    )
    weights = dict(
        zip(vocabulary, model.coefficientMatrix.toArray().T.tolist(), strict=True)
    )
    classifier = LicenseClassifier(
        weights, model.interceptVector.toArray().tolist(), templates
    )
    return _calibrate(classifier, examples.filter(is_held_out))


def scan_licenses(
    documents: DataFrame,
    classifier: LicenseClassifier,
    paragraph_break: str = PARAGRAPH_BREAK,
) -> DataFrame:
    """Return `doc_id`, the confirmed `licenses` and the underlying `findings` for each input row.

    A finding pairs a zero-based paragraph index with a predicted license family, so a dual license
    produces two. A finding is confirmed if the paragraph matches a template of that family.
    `paragraph_break` is a regex. Null and empty texts have no findings. Each row is classified on
    its own text, even if IDs are null or duplicated.
    """
    template_ngrams = {
        ngram
        for texts in classifier.templates.values()
        for text in texts
        for ngram in text
    }
    keywords = sorted(
        ngram for ngram in template_ngrams - FUNCTION_WORDS if " " not in ngram
    )
    keyed_df = documents.select("doc_id", locator().alias("locator"), "text")
    # A paragraph with no keyword cannot match a template, so it is safe to drop before scoring.
    paragraphs = _split_paragraphs(keyed_df, paragraph_break, "locator").filter(
        F.exists("words", lambda word: word.isin(keywords))
    )
    ngrams = _known_ngrams(list(classifier.weights))
    findings_df = (
        _classify_paragraphs(
            paragraphs.select("locator", "paragraph", ngrams), classifier
        )
        .groupBy("locator")
        .agg(F.sort_array(F.collect_list("finding")).alias("findings"))
    )
    findings = F.coalesce("findings", F.array())
    confirmed_families = F.filter(findings, lambda finding: finding.confirmed).family
    return (
        join_skewed(keyed_df.drop("text"), findings_df, "locator", "left")
        .select("doc_id", F.sort_array(F.array_distinct(confirmed_families)), findings)
        .toDF("doc_id", "licenses", "findings")
    )


def _classify_paragraphs(
    paragraphs: DataFrame, classifier: LicenseClassifier
) -> DataFrame:
    """Classify (locator, paragraph, grams) rows, returning (locator, finding) per predicted family.

    A paragraph that also matches other families' templates is reclassified with the n-grams of the
    detected families removed. This takes as many passes as the most licenses in any one paragraph.
    """
    templates = _typed_literal(
        classifier.templates, "map<string, array<array<string>>>"
    )
    prediction = F.array_position("logits", F.array_max("logits")).cast("int") - 1
    family = F.lit(list(CLASSES))[prediction]
    detected_families = F.array_append("named", family)

    def get_coverage(license_family: Column) -> Column:
        return _template_coverage(
            F.array_union("grams", "explained"), templates[license_family]
        )

    finding = F.struct(
        "paragraph",
        family.alias("family"),
        F.exp(_log_probability(F.col("logits"), prediction)).alias("probability"),
        get_coverage(family).alias("coverage"),
        (get_coverage(family) >= MIN_COVERAGE).alias("confirmed"),
    )
    matched_ngrams = F.array_intersect("grams", F.flatten(templates[family]))
    remaining_families = F.array_except(F.map_keys(templates), detected_families)
    output_cols = [
        finding.alias("finding"),
        F.array_except("grams", matched_ngrams).alias("grams"),
        F.concat("explained", matched_ngrams).alias("explained"),
        detected_families.alias("named"),
        F.exists(
            remaining_families, lambda other: get_coverage(other) >= MIN_COVERAGE
        ).alias("has_more"),
    ]

    empty_array = F.array().cast("array<string>")
    pending_df = paragraphs.withColumns(
        {"explained": empty_array, "named": empty_array}
    )
    results = []
    while True:
        scored_df = classifier.log_odds(pending_df).filter(
            (prediction > 0) & ~F.array_contains("named", family)
        )
        classified_df, metrics = materialize_with_metrics(
            scored_df.select("locator", "paragraph", *output_cols),
            unfinished=F.count_if("has_more"),
        )
        results.append(classified_df.select("locator", "finding"))
        if not metrics["unfinished"]:
            return reduce(DataFrame.union, results)
        pending_df = classified_df.filter("has_more").select(pending_df.columns)


def _split_paragraphs(
    documents: DataFrame, paragraph_break: str, *passthrough_cols: str
) -> DataFrame:
    parts = F.posexplode(F.split("text", paragraph_break)).alias("paragraph", "words")
    paragraphs = documents.select(*passthrough_cols, parts)
    return computed_once(
        paragraphs.withColumn("words", _extract_words(F.col("words"))), "words"
    )


def _extract_words(text: Column) -> Column:
    normalized = F.replace(F.lower(text), F.lit("licence"), F.lit("license"))
    return F.regexp_extract_all(normalized, F.lit(r"[a-z0-9ß-ɏ]+"), 0)


def _extract_ngrams(words: Column) -> Column:
    bigrams = F.transform(
        words, lambda word, i: F.concat_ws(" ", word, F.get(words, i + 1))
    )
    return F.array_union(words, bigrams)


def _known_ngrams(vocabulary: list[str]) -> Column:
    return F.filter(
        _extract_ngrams(F.col("words")), lambda ngram: ngram.isin(vocabulary)
    ).alias("grams")


def _template_coverage(ngrams: Column, templates: Column) -> Column:
    """Return the highest fraction of any single template's n-grams found in `ngrams`."""
    coverages = F.transform(
        templates,
        lambda template: F.size(F.array_intersect(template, ngrams)) / F.size(template),
    )
    return F.array_max(coverages)


def _log_probability(logits: Column, index: Column) -> Column:
    max_logit = F.array_max(logits)
    sum_exp = F.aggregate(
        logits, F.lit(0.0), lambda acc, logit: acc + F.exp(logit - max_logit)
    )
    return logits[index] - max_logit - F.log(sum_exp)


def _texts_to_ngrams(
    spark: SparkSession, texts_by_family: dict
) -> dict[str, list[list[str]]]:
    """Convert each text to n-grams with the same Spark expressions used to tokenize the corpus."""
    ngrams = F.transform_values(
        _typed_literal(texts_by_family, "map<string, array<string>>"),
        lambda _, texts: F.transform(
            texts, lambda text: let(_extract_words(text), _extract_ngrams)
        ),
    )
    return spark.range(1, numPartitions=1).select(ngrams).first()[0]


def _sample_background(
    documents: DataFrame, vocabulary: list[str], templates: dict, max_paragraphs: int
) -> list[list[str]]:
    """Sample paragraphs with low template coverage and return their in-vocabulary n-grams."""
    sample = documents.filter(
        hash_bucket("doc_id", max(documents.count(), 1)) < max_paragraphs
    )
    all_templates = _typed_literal(sum(templates.values(), []), "array<array<string>>")
    background_df = (
        _split_paragraphs(sample, "\n")
        .select(F.xxhash64("words").alias("draw"), _known_ngrams(vocabulary))
        .orderBy("draw")
        .limit(max_paragraphs)
        .filter(_template_coverage(F.col("grams"), all_templates) < MIN_COVERAGE / 2)
    )
    return [row.grams for row in sorted(background_df.collect())]


def _generate_examples(
    notices: dict[str, list[list[str]]], background: list[list[str]]
) -> list[dict]:
    """Generate labeled examples for every class, alternating with and without background text.

    About half of the examples are labeled `unknown`.
    """
    choose = random.Random(0).choice
    negatives = background + notices["unknown"]
    examples = [(0, ngrams) for ngrams in background]
    for label, family in enumerate(CLASSES):
        for i in range(_EXAMPLES_PER_FAMILY * (1 if label else len(CLASSES) // 2)):
            notice = notices[family][i // 2 % len(notices[family])]
            examples.append((label, notice + choose(negatives) if i % 2 else notice))
    return [
        {"number": example_id, "label": label, "grams": sorted(set(ngrams))}
        for example_id, (label, ngrams) in enumerate(examples)
    ]


def _calibrate(
    classifier: LicenseClassifier, holdout_df: DataFrame
) -> LicenseClassifier:
    """Apply the temperature and `unknown` offset that maximize the held-out log-likelihood."""
    calibrated_logits = F.transform(
        "logits",
        lambda logit, i: (logit + (i == 0).cast("int") * F.col("shift"))
        / F.col("heat"),
    )
    _, temperature, shift = max(
        classifier.log_odds(holdout_df)
        .withColumn("heat", F.explode(F.lit(list(_TEMPERATURES))))
        .withColumn("shift", F.explode(F.lit(list(_UNKNOWN_SHIFTS))))
        .groupBy("heat", "shift")
        .agg(
            F.avg(
                let(calibrated_logits, lambda z: _log_probability(z, F.col("label")))
            ).alias("fit")
        )
        .select("fit", "heat", "shift")
        .collect()
    )
    unknown_intercept, *family_intercepts = classifier.intercepts
    return LicenseClassifier(
        {
            ngram: [w / temperature for w in weights]
            for ngram, weights in classifier.weights.items()
        },
        [
            intercept / temperature
            for intercept in (unknown_intercept + shift, *family_intercepts)
        ],
        classifier.templates,
    )


def _typed_literal(value: object, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _literal_dataframe(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    rows_array = _typed_literal(rows, f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(rows_array))
