"""Tests for secret candidate spans and the random forest that filters out false positives.

All credentials are synthetic and come from a seeded random generator.
"""

import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spreadhouse.llm.secret_scan import (
    find_candidates,
    scan_secrets,
    train_secret_filter,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import collect_multiset, get_physical_plan

FILE_SCHEMA = "doc_id bigint, text string, file string"


def generate_labelled_files(seed, count):
    """Yield files with one candidate each. Even ids are true positives, odd ids false positives."""
    rng = random.Random(seed)
    for doc_id in range(count):
        key = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randrange(20, 40))
        )
        checksum = f"{rng.getrandbits(160):040x}"
        true_positives = [
            (f'api_key = "{key}"', "app/config.py"),
            (f"token: {checksum}", "deploy/prod.env"),
        ]
        false_positives = [
            (f"commit: {checksum}", "app/config.py"),
            (f'api_key = "{key}"', "tests/fixtures.py"),
            ('api_key = "your_secret_key_here"', "app/config.py"),
            ("DefaultConnectionManagerFactory", "deploy/prod.env"),
        ]
        line, file_path = rng.choice(false_positives if doc_id % 2 else true_positives)
        yield doc_id, f"{generate_text(rng.random(), 5)} {line} {generate_text(rng.random(), 5)}", file_path


@pytest.fixture(scope="module")
def findings(spark):
    candidates_df = find_candidates(
        documents(spark, list(generate_labelled_files(1, 400)), FILE_SCHEMA),
        path="file",
    )
    return candidates_df.withColumn("is_secret", F.col("doc_id") % 2 == 0)


@pytest.fixture(scope="module")
def secret_filter(findings):
    return train_secret_filter(findings, max_findings=300)


def test_filters_false_positives_in_held_out_files(spark, secret_filter):
    docs_df = documents(spark, list(generate_labelled_files(2, 200)), FILE_SCHEMA)
    flagged_ids = {
        row.doc_id
        for row in scan_secrets(docs_df, secret_filter, path="file").collect()
    }
    assert len(flagged_ids ^ set(range(0, 200, 2))) <= 4


def test_spans_are_exact_in_edge_case_and_long_texts(spark):
    key = f"{random.Random(3).getrandbits(128):032x}"
    texts = {
        1: f"{key} é🙂 pwd='{key[:9]}'; again {key}",
        2: f"{generate_text(1, 100_000)} secret={key}",
        3: "A1" * 200_000,
        None: f"see https://a.example/ {key}",
    }
    docs_df = documents(spark, [*EDGE_CASE_ROWS, *texts.items(), (1, texts[1])])
    candidates_df = find_candidates(docs_df)
    rows = candidates_df.collect()
    assert all(texts[row.doc_id][row.start : row.end] == row.value for row in rows)
    assert Counter((row.doc_id, row.value) for row in rows) == Counter(
        [(1, key), (1, key[:9]), (1, key), (2, key), (3, texts[3]), (None, key)]
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(candidates_df))


def test_scoring_handles_null_paths_long_values_and_empty_tables(spark, secret_filter):
    docs_df = documents(
        spark, [(None, "key=" + "A1" * 50_000, None), (1, None, None)], FILE_SCHEMA
    )
    [finding] = secret_filter.score(find_candidates(docs_df, path="file")).collect()
    assert 0 <= finding.probability <= 1
    assert scan_secrets(documents(spark, []), secret_filter).count() == 0


@pytest.mark.parametrize(("label", "reported"), [(None, 4), (True, 4), (False, 0)])
def test_training_handles_unlabelled_or_single_class_findings(
    spark, findings, label, reported
):
    labelled_df = findings.withColumn("is_secret", F.lit(label).cast("boolean"))
    docs_df = documents(spark, list(generate_labelled_files(4, 4)), FILE_SCHEMA)
    assert (
        len(
            collect_multiset(
                scan_secrets(docs_df, train_secret_filter(labelled_df, trees=2))
            )
        )
        == reported
    )
