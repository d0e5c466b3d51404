"""Detect and redact PII and the terms that could disclose it, using only Spark SQL functions.

Regexes detect the protected entities: email addresses, IP addresses, card and phone numbers. Masking them
is not enough if a surname or street name remains next to the mask. Following Sánchez and Batet, "C-sanitized: a
privacy model for document redaction and sanitization" (2016), corpus statistics estimate how much a term
discloses about an entity:

    disclosure = PMI(entity; term) / IC(entity) = log(p(entity, term) / (p(entity) p(term))) / -log p(entity)

Probabilities are fractions of all documents. The ratio is 0 for an unrelated term and 1 for a term that only
occurs with the entity. In texts that contain the entity, a term over the threshold is generalised, or
removed if its generalisation is also over the threshold. Texts without PII are never modified.

A null text has no spans and stays null. Identical texts get identical spans regardless of id, and each
duplicate counts as a document.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeline.llm.spans import let, find_regex_spans, replace_spans
from pledgeline.llm.steps import (
    broadcast_if_small,
    left_join_value,
    read,
    store,
    select_doc_texts,
)

# Regex for each entity kind. The lookbehinds and possessive quantifiers do not change the matches: they prevent
# quadratic backtracking and stack overflows in Java's regex engine on very long runs of letters or digits.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "generalised", "removed")

# A character that every match of a kind must contain. Checking for it is much cheaper than running the regex.
_PREFILTER_CHARS = {"email": "@", "phone": "+"}

_TERM_PATTERN = r"\p{L}[\p{L}\p{M}]*+"
_SPANS_TYPE = "array<struct<start: int, kind: int, end: int, value: string>>"


def first_letters(term: Column) -> Column:
    """Generalise a term to its three-letter prefix followed by a wildcard."""
    return F.concat(F.substring(term, 1, 3), F.lit("*"))


@dataclass(frozen=True)
class RedactionPolicy:
    """Settings for which terms are redacted and how they are generalised.

    A term is redacted if its disclosure is at least `max_disclosure`. With fewer than `min_occurrences` in the distinct
    texts containing the entity, the estimate is unreliable, so it is smoothed as if the term also occurred in `prior_docs`
    random documents. A unique name next to a unique address is still redacted in a corpus of about 250 documents or more.
    `generalise` maps a lower-case term to a broader one, for example through a taxonomy, or to null if there is none.
    """

    max_disclosure: float = 0.8
    min_occurrences: int = 2
    generalise: Callable[[Column], Column] = first_letters
    prior_docs: float = 2.0


def find_personal_data(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return `doc_id` and `spans` (`kind`, `start`, `end`) for every row. Spans are sorted by start, then in `KINDS` order."""
    keyed = select_doc_texts(docs).select("doc_id", _text_key().alias("text_key"))
    joined, spans_col = left_join_value(
        keyed,
        F.col("text_key"),
        _find_spans_by_text(docs, _find_entity_spans(), policy),
    )
    labelled_spans = F.transform(
        F.coalesce(spans_col, _empty_spans()),
        lambda span: F.struct(
            _kind_name(span).alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )
    return joined.select("doc_id", labelled_spans.alias("spans"))


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Replace each PII span in `text` with its generalisation or a mask like `[EMAIL]`, preserving all rows and columns."""

    def get_replacement(span: Column) -> Column:
        mask = F.concat(F.lit("["), F.upper(_kind_name(span)), F.lit("]"))
        return F.when(_kind_name(span) == "generalised", span["value"]).otherwise(mask)

    # Most texts contain no PII and bypass the join and its shuffle.
    entities = _find_entity_spans()
    joined, spans_col = left_join_value(
        docs.filter(F.size(entities) > 0),
        _text_key(),
        _find_spans_by_text(docs, entities, policy),
    )
    redacted = joined.withColumn(
        "text", replace_spans(F.col("text"), F.col(spans_col), get_replacement)
    ).drop(spans_col)
    return docs.filter(F.size(entities) == 0).union(redacted)


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's entity counts by kind, a digest of its entity spans, and all its spans as a string."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return find_personal_data(read(spark, source_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def _text_key() -> Column:
    return F.unhex(F.md5("text"))


def _empty_spans() -> Column:
    return F.array().cast(_SPANS_TYPE)


def _kind_name(span: Column) -> Column:
    return F.lit(list(KINDS))[span["kind"]]


def _make_span(start: Column, kind: Column, end: Column, value: Column) -> Column:
    return F.struct(
        start.alias("start"), kind.alias("kind"), end.alias("end"), value.alias("value")
    )


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(position: Column) -> Column:
        digit = F.substring(digits, -position, 1).cast("int")
        return (
            F.when(position % 2 == 1, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    positions = F.sequence(F.lit(1), F.length(digits))
    return (
        F.aggregate(
            positions, F.lit(0), lambda acc, position: acc + weight_digit(position)
        )
        % 10
        == 0
    )


def _normalise_entity(kind: str, value: Column) -> Column:
    """Return the canonical form of a matched entity, or null if the match is invalid."""
    if kind == "email":
        return F.lower(value)
    if kind == "ip":
        return F.when(
            F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255),
            value,
        )
    if kind == "card":
        return let(
            _extract_digits(value),
            lambda digits: F.when(
                F.length(digits).between(12, 19) & _passes_luhn(digits), digits
            ),
        )
    return let(
        _extract_digits(value),
        lambda digits: F.when(F.length(digits).between(9, 15), digits),
    )


def _find_entity_spans() -> Column:
    """Return the valid entity spans in `text`, each with its normalised entity as the value. Never null."""
    text = F.col("text")

    def find_by_kind(kind: str) -> Column:
        kind_index = F.lit(KINDS.index(kind))
        prefiltered = (
            F.when(text.contains(_PREFILTER_CHARS[kind]), text).otherwise("")
            if kind in _PREFILTER_CHARS
            else text
        )
        matches = find_regex_spans(prefiltered, PATTERNS[kind])
        return F.transform(
            matches,
            lambda m: _make_span(
                m["start"], kind_index, m["end"], _normalise_entity(kind, m["value"])
            ),
        )

    valid = F.filter(
        F.concat(*map(find_by_kind, PATTERNS)), lambda span: span["value"].isNotNull()
    )
    return F.when(text.rlike("[0-9@]"), F.sort_array(valid)).otherwise(_empty_spans())


def _extract_terms() -> Column:
    return F.regexp_extract_all("text", F.lit(_TERM_PATTERN), 0)


def _expand_terms(terms: Column, policy: RedactionPolicy) -> Column:
    """Return the lower-cased terms followed by their generalisations."""
    lowercased = F.transform(terms, lambda term: F.lower(term))
    return let(
        lowercased,
        lambda base_terms: F.concat(
            base_terms, F.transform(base_terms, lambda term: policy.generalise(term))
        ),
    )


def _find_spans_by_text(
    docs: DataFrame, entities: Column, policy: RedactionPolicy
) -> DataFrame:
    """Return `text_key` and all `spans` for each distinct text that contains an entity."""
    texts = docs.select("text")
    # Exploding a single-element array blocks predicate pushdown, which would evaluate the regex search twice.
    pii_texts = store(
        texts.select("text", F.explode(F.array(entities)).alias("spans"))
        .filter("size(spans) > 0")
        .groupBy("text", "spans")
        .agg(F.expr("count(*) AS copies"))
        .withColumn("text_key", _text_key())
    )
    mentions = _build_subject_mentions(pii_texts)

    # Replace email addresses with spaces so that their parts are not extracted as terms.
    emails = F.filter("spans", lambda span: _kind_name(span) == "email")
    text_without_emails = replace_spans(
        F.col("text"),
        emails,
        lambda span: F.repeat(F.lit(" "), span["end"] - span["start"]),
    )
    masked_texts = pii_texts.select(
        "text_key", "copies", text_without_emails.alias("text")
    )

    concepts_by_subject = _find_revealing_concepts(
        texts, masked_texts, mentions, policy
    )
    revealing_concepts = store(
        mentions.join(concepts_by_subject, "subject")
        .select("text_key", "notion")
        .distinct()
    )
    spans = pii_texts.select("text_key", F.explode("spans").alias("span")).union(
        _find_term_spans(masked_texts, revealing_concepts, policy)
    )
    return store(
        spans.groupBy("text_key").agg(F.expr("sort_array(collect_list(span)) AS spans"))
    )


def _build_subject_mentions(pii_texts: DataFrame) -> DataFrame:
    """Return distinct `text_key` and `subject` pairs with the subject's document count.

    Entities that occur in exactly the same texts are disclosed by the same terms, so they are grouped into one subject.
    A duplicated directory of a thousand addresses therefore costs no more than a single address.
    """
    text_entities = store(
        pii_texts.selectExpr("text_key", "copies", "inline(spans)")
        .drop("start", "end")
        .distinct()
    )
    entities = text_entities.groupBy("kind", "value").agg(
        F.expr("bit_xor(xxhash64(text_key)) AS subject"),
        F.expr("sum(copies) AS subject_docs"),
    )
    mentions = text_entities.join(store(entities), ["kind", "value"])
    return store(mentions.select("text_key", "subject", "subject_docs").distinct())


def _find_revealing_concepts(
    texts: DataFrame,
    masked_texts: DataFrame,
    mentions: DataFrame,
    policy: RedactionPolicy,
) -> DataFrame:
    """Return the pairs of `subject` and term or generalisation (`notion`) that reach the disclosure threshold."""

    def flag_first_occurrences(sorted_concepts: Column) -> Column:
        return F.transform(
            sorted_concepts,
            lambda concept, i: F.struct(
                concept, ~concept.eqNullSafe(F.get(sorted_concepts, i - 1))
            ),
        )

    occurrences = let(
        F.sort_array(_expand_terms(_extract_terms(), policy)), flag_first_occurrences
    )
    cooccurrences = store(
        masked_texts.join(mentions, "text_key")
        .select(
            "subject",
            "subject_docs",
            "copies",
            F.inline_outer(occurrences).alias("notion", "first"),
        )
        .groupBy("subject", "subject_docs", "notion")
        .agg(
            F.expr("sum(if(first, copies, 0)) AS joint_docs"),
            F.expr("count(*) AS occurrences"),
        )
    )
    candidate_concepts = broadcast_if_small(
        store(cooccurrences.select("notion").distinct())
    )
    doc_concepts = F.array_distinct(
        _expand_terms(F.array_distinct(_extract_terms()), policy)
    )
    corpus_concepts = texts.select(F.explode_outer(doc_concepts).alias("notion"))
    docs_by_concept = corpus_concepts.join(
        candidate_concepts, "notion", "semi"
    ).groupBy("notion")
    doc_frequencies = store(docs_by_concept.agg(F.expr("count(*) AS notion_docs")))

    p_subject = F.col("subject_docs") / max(texts.count(), 1)
    prior = F.when(
        F.col("occurrences") < policy.min_occurrences, policy.prior_docs
    ).otherwise(0)
    information_content = -F.log(p_subject)
    pmi = (
        F.log(
            (F.col("joint_docs") + prior * p_subject) / (F.col("notion_docs") + prior)
        )
        + information_content
    )
    is_revealing = F.try_divide(pmi, information_content) >= policy.max_disclosure
    return (
        cooccurrences.join(doc_frequencies, "notion")
        .filter(is_revealing)
        .select("subject", "notion")
    )


def _find_term_spans(
    masked_texts: DataFrame, revealing_concepts: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return `text_key` and `span` for every occurrence of a revealing term. The span's value is its generalisation."""
    unsafe_generalisations = revealing_concepts.selectExpr(
        "text_key", "notion AS broader", "true AS reveals"
    )
    safe_generalisation = F.when(F.isnull("reveals"), F.col("broader"))
    replacements = (
        revealing_concepts.withColumn("broader", policy.generalise(F.col("notion")))
        .join(unsafe_generalisations, ["text_key", "broader"], "left")
        .select("text_key", "notion", safe_generalisation.alias("broader"))
    )
    matches = masked_texts.join(revealing_concepts, "text_key", "semi").select(
        "text_key", F.inline(find_regex_spans(F.col("text"), _TERM_PATTERN))
    )
    terms = matches.withColumn("notion", F.lower("value"))
    kind = F.when(F.isnull("broader"), KINDS.index("removed")).otherwise(
        KINDS.index("generalised")
    )
    span = _make_span(F.col("start"), kind, F.col("end"), F.col("broader"))
    return terms.join(replacements, ["text_key", "notion"]).select(
        "text_key", span.alias("span")
    )
