"""All keys and passwords in this module are synthetic test data."""

import math
import random
import string
import time
import uuid
from collections import Counter
from hashlib import sha256
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, size

from gleanery.llm.queries import secret_report
from gleanery.llm.randomness import RandomnessModel, generate_training_samples
from gleanery.llm.secret_scan import find_secrets, redact
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_rows,
    generate_text,
)
from tests.support import final_plan, create_df, records, collect_sorted_tuples

FAKE_API_KEY = "xQ7pL2vN9zR4tB8kW3mYc5Hd"
HEX_STRING = "0123456789abcdef" * 2
TEXT_FRAGMENTS = [
    "PassWord",
    "token",
    "api_key",
    "APIKEY",
    "secret",
    "=",
    ":",
    " ",
    '"',
    "'",
    "🙂",
    "\n",
]
TEXT_FRAGMENTS += [
    "ab",
    "hunter2",
    "AKIA",
    "X1Y2Z3W4",
    "0a1b2c3d4e5f",
    "ſecret",
    "toKen",
]


@pytest.fixture(scope="module")
def model(spark):
    return RandomnessModel.fit(
        generate_training_samples(create_corpus_df(spark, generate_rows(200)))
    )


def get_secret_spans(row):
    return [tuple(secret.values()) for secret in row["secrets"]]


def test_rule_based_detection_matches_reference_patterns(spark, model):
    rng = random.Random(0)
    rows = [(n, "".join(rng.choices(TEXT_FRAGMENTS, k=60))) for n in range(600)]
    rows += [
        *EDGE_CASE_ROWS,
        (700, f"{generate_text(700, 30)} token: {HEX_STRING} AKIA{'Q7' * 8} " * 700),
    ]
    scanned_df = find_secrets(create_corpus_df(spark, rows), model)
    actual = records(scanned_df)
    assert len(actual) == len(rows) and "Python" not in final_plan(scanned_df)
    for row in actual:
        assert [
            s for s in get_secret_spans(row) if s[0] != "random"
        ] == plain.find_secret_spans(row["text"])


def test_report_counts_and_digests_for_rule_edge_cases(spark, tmp_path):
    cases = [
        (None, ""),
        ("", ""),
        (f"token=abcde AKIA{'Z' * 15} {'f' * 23}", ""),
        (
            f"token=abcdef AKIA{'Z' * 16} {'f' * 24}",
            "assign:6:12,access:13:33,hex:34:58",
        ),
        ("é🙂\0 'Api_Key' : 'abcdef'", "assign:17:23"),
        (f"ſecret=abcdef token\t=abcdef akia{'Z' * 16} {'F' * 24}", ""),
        ("token=secret=abcdef", "assign:6:19"),
        ("secret=token:abcdef", ""),
        (f"passwd={HEX_STRING}", "assign:7:39,hex:7:39"),
        (f"token=AKIA{'7' * 24}", "assign:6:34,access:6:34,hex:10:34"),
    ]
    docs_df = create_corpus_df(spark, enumerate(text for text, _ in cases))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    report_df = secret_report(spark, str(tmp_path))
    rows = collect_sorted_tuples(
        report_df, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256"
    )
    for (_, *counts, digest), (_, expected) in zip(rows, cases, strict=True):
        assert counts == [expected.count(kind) for kind in ("assign", "access", "hex")]
        assert digest == sha256(expected.encode()).hexdigest()


def test_model_detects_random_strings_missed_by_rules(spark, model):
    docs_df = create_corpus_df(
        spark,
        [(1, f"é🙂 {FAKE_API_KEY} get_user_account_balance passwd={FAKE_API_KEY}")],
    )
    (row,) = records(find_secrets(docs_df, model))
    assert get_secret_spans(row) == [("random", 3, 27), ("assign", 60, 84)]


def test_model_classifies_held_out_keys_and_identifiers(spark, model):
    rng = random.Random(1)
    letters = string.ascii_letters
    alphabets = [
        letters + string.digits,
        letters + string.digits + "+/",
        "0123456789abcdef",
    ]
    words = "get user account balance read buffer handler list service value timer queue".split()
    keys = ["".join(rng.choices(rng.choice(alphabets), k=32)) for _ in range(300)]
    naming_styles = ["_".join, "/".join, lambda parts: "".join(map(str.title, parts))]
    identifiers = [rng.choice(naming_styles)(rng.sample(words, 5)) for _ in range(300)]
    rows = [(True, key) for key in keys] + [
        (False, name) for name in [*identifiers, "1234567890" * 3]
    ]
    labeled_df = create_df(spark, "is_random boolean, sample string", rows).repartition(
        2
    )
    misclassified_df = labeled_df.filter(
        (model.score(col("sample")) >= 0.5) != col("is_random")
    )
    assert misclassified_df.count() <= 6


def test_uuids_and_identifiers_with_acronyms_and_versions_are_not_redacted(
    spark, model
):
    rng = random.Random(2)
    uuids = [str(uuid.UUID(int=rng.getrandbits(128), version=4)) for _ in range(50)]
    identifiers = """
        AES256GCMEncryptionKeyV2 libstdc++-v3-x86_64-linux-gnu ISO8601DateTimeFormatterV4
        X509CertificateChainBuilder TLS_ECDHE_RSA_WITH_AES_128_GCM_SHA256 glibc-2_31-ppc64le-static
    """.split()
    benign_texts = [
        *identifiers,
        *uuids,
        uuids[0].upper(),
        f"/accounts/{uuids[1]}/settings/profile",
    ]
    secret_texts = [f"token={uuids[2]}", f"{uuids[3]}-{FAKE_API_KEY}"]
    redacted = collect_sorted_tuples(
        redact(create_corpus_df(spark, enumerate(benign_texts + secret_texts)), model),
        "doc_id",
        "text",
    )
    assert [text for _, text in redacted] == [
        *benign_texts,
        "token=<SECRET>",
        "<SECRET>",
    ]


def test_calibration_picks_lowest_threshold_within_false_positive_rate(spark, model):
    rng = random.Random(3)
    identifiers = [
        "part_" + "".join(rng.choices(string.hexdigits, k=18)) for _ in range(400)
    ]
    identifiers_df = create_df(
        spark, "sample string", zip([*identifiers, None, FAKE_API_KEY[:10]])
    )
    calibrated_model = model.calibrated(identifiers_df, false_alarms=0.05)
    docs_df = create_corpus_df(spark, enumerate(identifiers))
    flagged_at_threshold, flagged_at_lower_threshold = (
        find_secrets(docs_df, calibrated_model, threshold=threshold)
        .filter(size("secrets") > 0)
        .count()
        for threshold in (None, calibrated_model.threshold - 0.01)
    )
    assert (
        flagged_at_threshold <= 20 < flagged_at_lower_threshold
        and calibrated_model.threshold > model.threshold
    )


def test_fitted_log_ratios_match_reference_markov_models(spark):
    char_classes = [
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
        "+/_-=",
    ]
    class_by_char = {
        character: char_class for char_class in char_classes for character in char_class
    }

    def transition_probability(sample, a, b):
        next_char_counts = Counter(
            second for first, second in pairwise(sample) if first == a
        )
        next_classes = [
            class_by_char[second]
            for first, second in pairwise(sample)
            if class_by_char[first] == class_by_char[a]
        ]
        backoff_prob = (
            0.99
            * (next_classes.count(class_by_char[b]) + 1)
            / (len(next_classes) + 5)
            / len(class_by_char[b])
            + 0.01 / 128
        )
        return (
            0.7 * (next_char_counts[b] + backoff_prob) / (next_char_counts.total() + 1)
            + 0.3 * backoff_prob
        )

    identifier = "get_user_account_balance_V2"
    rows = [
        (FAKE_API_KEY, True),
        (identifier, False),
        (None, True),
        ("unlabelled", None),
    ]
    fitted_model = RandomnessModel.fit(
        create_df(spark, "sample string, is_random boolean", rows)
    )
    for a, b in pairwise(FAKE_API_KEY + identifier):
        expected = math.log(
            transition_probability(FAKE_API_KEY, a, b)
            / transition_probability(identifier, a, b)
        )
        assert fitted_model.log_ratios[128 * ord(a) + ord(b)] == pytest.approx(
            expected, abs=0.001
        )


def test_redaction_merges_overlapping_secrets_and_preserves_other_text(spark, model):
    rows = [
        (1, f'é token = "x{HEX_STRING}." and {FAKE_API_KEY}'),
        (2, HEX_STRING),
        (3, "clean"),
        (4, None),
        (5, ""),
    ]
    docs_df = create_corpus_df(spark, rows)
    redacted_df = redact(docs_df, model)
    assert redacted_df.columns == docs_df.columns
    assert collect_sorted_tuples(redacted_df, "doc_id", "text") == [
        (1, 'é token = "<SECRET>" and <SECRET>'),
        (2, "<SECRET>"),
        *rows[2:],
    ]


def test_redaction_time_is_comparable_to_scan_time_on_long_text(spark, model):
    docs_df = create_corpus_df(
        spark, [(1, "\ufeffé🙂 a line of a leaked log, password=hunter2" * 16_000)], 1
    )
    scan_start = time.monotonic()
    assert collect_sorted_tuples(find_secrets(docs_df, model), size("secrets")) == [
        (16_000,)
    ]
    scan_end = time.monotonic()
    expected = "\ufeffé🙂 a line of a leaked log, password=<SECRET>" * 16_000
    assert collect_sorted_tuples(redact(docs_df, model), "text") == [(expected,)]
    assert time.monotonic() - scan_end < 5 * (scan_end - scan_start)


def test_score_is_mean_log_ratio_of_character_bigrams(spark, model):
    samples = [FAKE_API_KEY, "get_user_account", "é🙂x", "a", ""]
    scored_rows = collect_sorted_tuples(
        create_df(spark, "sample string", zip(samples)), "*", model.score(col("sample"))
    )
    for sample, score in scored_rows:
        char_codes = [min(ord(character), 127) for character in sample]
        log_ratios = [model.log_ratios[128 * a + b] for a, b in pairwise(char_codes)]
        assert score == pytest.approx(sum(log_ratios) / max(len(log_ratios), 1))


def test_only_rules_apply_without_training_samples(spark):
    untrained_model = RandomnessModel.fit(
        generate_training_samples(create_corpus_df(spark, []))
    )
    (row,) = records(
        find_secrets(
            create_corpus_df(spark, [(1, f"{FAKE_API_KEY} {HEX_STRING}")]),
            untrained_model,
        )
    )
    assert get_secret_spans(row) == [("hex", 25, 57)]
    assert find_secrets(create_corpus_df(spark, []), untrained_model).count() == 0
