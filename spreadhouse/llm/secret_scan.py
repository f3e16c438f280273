"""Detect credentials in text, using a random forest to filter out false positives.

A high-recall regex extracts candidates. Most are checksums, identifiers, placeholders or long
words, which a forest trained on labelled findings removes. No Python runs on the executors.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadhouse.llm.rows import document_key, null_to_empty, stored
from spreadhouse.operators.frames import with_columns_evaluated_once

# Common English and programming words found in placeholders and identifiers.
DICTIONARY = """
    access account admin and api app application auth base build cache change class client code
    config connection content create data database default demo dev dummy enter env error example
    factory fake false file for from get handler here host index input insert item java key lib list
    local login main manager model module name new node none not null number object output package
    pass password path placeholder private project public read redacted replace request resource
    response sample secret server service session set settings source src static string system temp
    test text that the this time todo token true type update user util value version with word your
""".split()

# Keywords that indicate a credential, and keywords that indicate a benign opaque value.
_CREDENTIAL_WORDS_PATTERN = "token|secret|passw|pwd|key|credential|bearer|auth"
_BENIGN_WORDS_PATTERN = (
    r"commit|sha\d|md5|hash|checksum|digest|etag|uuid|integrity|version|\bid\b|_id"
)

# Match a value after = or :, or any long run of characters typically used in keys.
_ASSIGNMENT_PATTERN = r"""[=:][ \t]{0,3}["'`]?"""
_KEY_CHAR_PATTERN = "[A-Za-z0-9_+/-]"
_CANDIDATE_PATTERN = (
    rf"""{_ASSIGNMENT_PATTERN}(?!//)[^\s"'`,;:=]{{8,}}+={{0,2}}"""
    rf"|(?<!{_KEY_CHAR_PATTERN}){_KEY_CHAR_PATTERN}{{20,}}+={{0,2}}"
)

_CONTEXT_CHARACTERS = 48
_FINDING_COLS = ("value", "before", "after", "path")


def find_candidates(docs: DataFrame, *, path: str | None = None) -> DataFrame:
    """Extract candidate credentials along with the context needed to classify them.

    Returns ``doc_id``, ``start`` and ``end`` (zero-based character offsets, end exclusive),
    ``value``, the context ``before`` and ``after`` it (stopping at adjacent candidates), and
    ``path``, read from the column named by the ``path`` argument.

    Null and empty texts have no candidates, and texts may be of any length. Ids and paths may be
    null. Duplicate rows are reported once, other columns are ignored, and empty input returns an
    empty DataFrame.
    """
    path_col = null_to_empty(F.col(path).cast("string") if path else F.lit(None))
    texts = docs.filter(F.col("text").rlike(_CANDIDATE_PATTERN)).select(
        document_key().alias("key"), path_col.alias("path"), "text"
    )
    split_df = with_columns_evaluated_once(
        texts,
        matches=F.regexp_extract_all("text", F.lit(_CANDIDATE_PATTERN), 0),
        gaps=F.split("text", _CANDIDATE_PATTERN),
    )
    gap = F.get("gaps", F.col("number"))
    context_length = F.lit(_CONTEXT_CHARACTERS)
    assignment_prefix = F.regexp_extract("match", f"^{_ASSIGNMENT_PATTERN}", 0)
    candidates = split_df.select(
        "*", F.posexplode("matches").alias("number", "match")
    ).select(
        "key",
        "path",
        "number",
        (F.length(gap) + F.length("match")).alias("advance"),
        F.substr("match", F.length(assignment_prefix) + 1).alias("value"),
        F.concat(F.right(gap, context_length), assignment_prefix).alias("before"),
        F.left(F.get("gaps", F.col("number") + 1), context_length).alias("after"),
    )
    end = F.sum("advance").over(Window.partitionBy("key", "path").orderBy("number"))
    return candidates.distinct().select(
        "key.doc_id",
        (end - F.length("value")).alias("start"),
        end.alias("end"),
        *_FINDING_COLS,
    )


@dataclass(frozen=True)
class SecretFilter:
    """A random forest and its training dictionary. If ``forest`` is None, all candidates pass."""

    forest: PipelineModel | None
    dictionary: Sequence[str]

    def score(self, candidates: DataFrame) -> DataFrame:
        """Add the ``probability`` that each :func:`find_candidates` row is a real credential."""
        if self.forest is None:
            return candidates.withColumn("probability", F.lit(1.0))
        features_df = _extract_features(
            candidates, F.struct("*").alias("row"), self.dictionary
        )
        probability = F.coalesce(
            F.get(vector_to_array(F.col("probability")), 1), F.lit(0.0)
        )
        return self.forest.transform(features_df).select(
            "row.*", probability.alias("probability")
        )


def train_secret_filter(
    findings: DataFrame,
    *,
    dictionary: Sequence[str] = DICTIONARY,
    max_findings: int = 50_000,
    trees: int = 40,
    max_depth: int = 10,
) -> SecretFilter:
    """Train a filter on labelled findings: the :func:`find_candidates` columns plus ``is_secret``.

    Uses at most ``max_findings`` distinct findings, sampled by hash. Findings with a null label or
    value are ignored. If none remain, the filter accepts every candidate.
    """
    valid_df = findings.select(*_FINDING_COLS, "is_secret").dropna(
        subset=["value", "is_secret"]
    )
    sample_df = (
        valid_df.distinct().orderBy(F.xxhash64(*valid_df.columns)).limit(max_findings)
    )
    label = F.col("is_secret").cast("double").alias("label")
    train_df = stored(_extract_features(sample_df, label, dictionary))
    if train_df.isEmpty():
        return SecretFilter(None, dictionary)

    numeric_cols = [name for name in train_df.columns if name not in ("label", "words")]
    stages = [
        CountVectorizer(
            inputCol="words", outputCol="seen_words", vocabSize=128, binary=True
        ),
        VectorAssembler(inputCols=[*numeric_cols, "seen_words"], outputCol="features"),
        RandomForestClassifier(
            numTrees=trees, maxDepth=max_depth, featureSubsetStrategy="onethird", seed=1
        ),
    ]
    return SecretFilter(Pipeline(stages=stages).fit(train_df), dictionary)


def scan_secrets(
    docs: DataFrame,
    secret_filter: SecretFilter,
    *,
    path: str | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the candidate credentials whose ``probability`` is at least ``min_probability``.

    The threshold is inclusive. See :func:`find_candidates` for how edge cases are handled.
    """
    scored_df = secret_filter.score(stored(find_candidates(docs, path=path)))
    return stored(scored_df).filter(F.col("probability") >= min_probability)


def _extract_features(
    df: DataFrame, passthrough: Column, dictionary: Sequence[str]
) -> DataFrame:
    """Return ``passthrough``, numeric value and context features, and the context ``words``."""
    value, before, after, path = (null_to_empty(name) for name in _FINDING_COLS)
    length = F.greatest(F.length(value), F.lit(1))

    def match_ratio(pattern: str, text: Column = value) -> Column:
        return 1 - F.length(F.regexp_replace(text, pattern, "")) / length

    def extract_tagged_words(text: Column, tag: str) -> Column:
        words = F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{tag}:"), word))

    word_pattern = (
        "|".join(map(re.escape, sorted(dictionary, key=len, reverse=True))) or "(?!)"
    )
    char_class_runs = F.regexp_count(value, F.lit("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"))
    identifier = F.regexp_extract(F.lower(before), r"([\w.-]+)\W*\z", 1)
    features = {
        "length": length,
        "digits": match_ratio("[0-9]"),
        "capitals": match_ratio("[A-Z]"),
        "symbols": match_ratio("[^A-Za-z0-9]"),
        "hexadecimal": match_ratio("[0-9a-fA-F]"),
        "class_transitions": (char_class_runs - 1) / length,
        "repeats": match_ratio(r"(.)(?=\1)"),
        "dictionary_coverage": match_ratio(word_pattern.lower(), F.lower(value)),
        "named_as_credential": identifier.rlike(_CREDENTIAL_WORDS_PATTERN),
        "named_as_harmless": identifier.rlike(_BENIGN_WORDS_PATTERN),
        "assigned": before.rlike(rf"{_ASSIGNMENT_PATTERN}\z"),
        "path_depth": F.regexp_count(path, F.lit("/")),
    }
    context_words = F.concat(
        F.array(
            F.concat(
                F.lit("prefix:"), F.regexp_extract(value, "^([a-z]{2,4}[_-]|AKIA)", 1)
            )
        ),
        F.slice(F.reverse(extract_tagged_words(before, "before")), 1, 2),
        F.slice(extract_tagged_words(after, "after"), 1, 1),
        extract_tagged_words(path, "path"),
    )
    numeric_cols = (
        feature.cast("double").alias(name) for name, feature in features.items()
    )
    return df.select(passthrough, *numeric_cols, context_words.alias("words"))
