"""Distinguish random strings from ordinary identifiers using two character-level Markov models.

Training and scoring use only built-in Spark functions. The models are stored as a single 128 by 128
table of log-likelihood ratios.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    concat,
    concat_ws,
    crc32,
    explode,
    floor,
    greatest,
    initcap,
    least,
    length,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    split,
    substring,
    substring_index,
    transform,
    translate,
    unhex,
    upper,
    xxhash64,
)

from gleanery.llm.expressions import let, large_literal
from gleanery.llm.sampling import sample_by_hash
from gleanery.sources.scratch import materialize

# Shorter strings have too few transitions to classify reliably.
MIN_LENGTH = 20
# Lower bound on the threshold, because training samples never cover every kind of identifier.
_MIN_THRESHOLD = 0.5
_HOLDOUT_MODULUS = 5

# Characters are encoded as ASCII codes; non-ASCII characters are clamped to the highest code.
_ASCII_SIZE = 128
_CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-=")
_CHAR_CLASS_BY_CODE = [
    next((chars for chars in _CHAR_CLASSES if chr(code) in chars), "")
    for code in range(_ASCII_SIZE)
]
# Interpolation weight of the character-class estimate in each transition probability.
_CHAR_CLASS_WEIGHT = 0.3

# Non-word parts of identifiers: acronyms, sizes and versions, and build tags.
_ACRONYMS = """
    AES API CBC CPU CRC CSV DNS EC GCM GPU HMAC HTML HTTP ID IO IPv JDBC JSON JWT LDAP MD PKCS RGB
    RPC RSA SDK SHA SQL SSH SSL TCP TLS UDP URL UTF XML
""".split()
_NUMBERS = "1 2 3 4 5 6 8 16 32 64 128 256 384 512 1024 2048 V1 V2 V3".split()
_TAGS = """
    aarch64 amd64 arm64 cfg cpp ctx gcc gnu i386 jdk17 lib linux msg musl pkg py3 rc1 src std tmp
    utf8 v1 v2 v3 win32 x64 x86_64
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios of each character bigram in random versus ordinary strings.

    A string that scores at least ``threshold`` is classified as random.
    """

    log_ratios: tuple[float, ...]
    threshold: float = _MIN_THRESHOLD

    @classmethod
    def fit(cls, samples: DataFrame, false_alarms: float = 0.01) -> "RandomnessModel":
        """Train on ``sample`` strings labelled by ``is_random``. Rows with a null are ignored.

        The threshold is calibrated with a preliminary fit that holds out a fifth of the ordinary
        samples, limiting the false positive rate on them to ``false_alarms``.
        """
        samples = materialize(samples.select("sample", "is_random").dropna())
        is_held_out = ~col("is_random") & (xxhash64("sample") % _HOLDOUT_MODULUS == 0)
        calibration_model = cls(_compute_log_ratios(samples.filter(~is_held_out)))
        threshold = calibration_model.calibrated(
            samples.filter(is_held_out), false_alarms
        ).threshold
        return cls(_compute_log_ratios(samples), threshold)

    def calibrated(
        self, identifiers: DataFrame, false_alarms: float
    ) -> "RandomnessModel":
        """Return a copy with its threshold calibrated on the ``sample`` column of ``identifiers``.

        Uses the lowest threshold, in steps of 0.01 from ``_MIN_THRESHOLD``, whose false positive
        rate is at most ``false_alarms``.
        """
        eligible = identifiers.filter(length("sample") >= MIN_LENGTH)
        score_bucket = floor(100 * self.score(col("sample"))).alias("hundredths")
        counts = dict(
            eligible.select(score_bucket).groupBy("hundredths").count().collect()
        )
        false_positive_budget = false_alarms * sum(counts.values())
        for score in sorted(counts, reverse=True):
            if (false_positive_budget := false_positive_budget - counts[score]) < 0:
                return replace(self, threshold=max((score + 1) / 100, _MIN_THRESHOLD))
        return replace(self, threshold=_MIN_THRESHOLD)

    def score(self, candidate: Column) -> Column:
        """Return the mean log-likelihood ratio per bigram; positive means more likely random."""
        bigrams = _encode_bigrams(candidate)
        total = let(
            large_literal(self.log_ratios, "array<double>"),
            lambda log_ratios: aggregate(
                bigrams, lit(0.0), lambda acc, bigram: acc + log_ratios[bigram]
            ),
        )
        return total / greatest(length(candidate) - 1, lit(1))


def generate_training_samples(docs: DataFrame, max_documents: int = 1000) -> DataFrame:
    """Generate synthetic labelled samples from a bounded sample of an unlabelled corpus.

    Ordinary samples are phrases from the documents formatted as identifiers and paths, some mixed
    with acronyms, numbers and build tags. Random samples are digests of those phrases in encodings
    commonly used for keys.
    """
    ids = docs.select("doc_id").distinct()
    sampled_docs = docs.join(
        broadcast(sample_by_hash(ids, max_documents, ids.count())),
        "doc_id",
        "left_semi",
    )
    phrase_pattern = r"(?U)\b(?:[A-Za-z]{2,20}\W{1,3}){3}[A-Za-z]{2,20}\b"
    phrases = sampled_docs.select(
        explode(regexp_extract_all("text", lit(phrase_pattern), 0)).alias("run")
    )
    words = regexp_replace("run", "[^A-Za-z]+", " ")
    phrase_hash = crc32(col("run").cast("binary"))
    truncated_words = regexp_replace(words, r"(\w{4})\w+", "$1")
    acronyms, numbers, tags = (
        [_pick_by_hash(choices, col("run"), seed) for seed in range(2)]
        for choices in (_ACRONYMS, _NUMBERS, _TAGS)
    )
    first_word, last_word = (substring_index(words, " ", count) for count in (1, -1))
    identifiers = array(
        concat(
            acronyms[0],
            numbers[0],
            initcap(first_word),
            acronyms[1],
            initcap(last_word),
        ),
        concat_ws(
            "_",
            acronyms[0],
            upper(first_word),
            acronyms[1],
            numbers[1],
            upper(last_word),
        ),
        concat_ws("-", first_word, tags[0], lower(numbers[0]), last_word, tags[1]),
        *(translate(words, " ", separator) for separator in ("", "_", "-", "/")),
        *(translate(initcap(variant), " ", "") for variant in (words, truncated_words)),
        translate(upper(words), " ", "_"),
        concat(translate(words, " ", "_"), lit("_"), phrase_hash.cast("string")),
    )
    digest = sha2("run", 256)
    base64 = substring(F.base64(unhex(digest)), 1, 40)
    alphanumeric = translate(base64, "+/", "")
    keys = array(
        digest, base64, translate(base64, "+/", "-_"), alphanumeric, upper(alphanumeric)
    )
    sample_pair = array(
        *(styles[phrase_hash % size(styles)] for styles in (identifiers, keys))
    )
    samples = phrases.select(posexplode(sample_pair).alias("label", "sample"))
    return samples.select("sample", (col("label") == 1).alias("is_random"))


def _compute_log_ratios(samples: DataFrame) -> tuple[float, ...]:
    bigrams = samples.select(
        "is_random", explode(_encode_bigrams(col("sample"))).alias("step")
    )
    counts = bigrams.groupBy("is_random", "step").count().collect()
    ordinary_probs, random_probs = (
        _chances(
            Counter(
                {bigram: n for is_random, bigram, n in counts if is_random == label}
            )
        )
        for label in (False, True)
    )
    return tuple(
        round(math.log(p / q), 3) for p, q in zip(random_probs, ordinary_probs)
    )


def _pick_by_hash(choices: list[str], key: Column, seed: int) -> Column:
    key_hash = xxhash64(key, lit(choices[0]), lit(seed))
    return large_literal(choices, "array<string>")[pmod(key_hash, lit(len(choices)))]


def _encode_bigrams(text: Column) -> Column:
    """Encode each pair of adjacent characters as a single integer."""

    def encode_pairs(codes: Column) -> Column:
        next_codes = F.slice(codes, 2, size(codes))
        return transform(next_codes, lambda code, i: codes[i] * _ASCII_SIZE + code)

    characters = split(text, "")
    return let(
        transform(characters, lambda c: least(F.ascii(c), lit(_ASCII_SIZE - 1))),
        encode_pairs,
    )


def _chances(counts: Counter[int]) -> list[float]:
    """Return the smoothed transition probability of every character bigram."""
    char_totals = Counter()
    class_totals = Counter()
    class_pair_counts = Counter()
    class_sizes = Counter(_CHAR_CLASS_BY_CODE)
    for bigram, count in counts.items():
        first, second = divmod(bigram, _ASCII_SIZE)
        char_totals[first] += count
        class_totals[_CHAR_CLASS_BY_CODE[first]] += count
        class_pair_counts[
            _CHAR_CLASS_BY_CODE[first], _CHAR_CLASS_BY_CODE[second]
        ] += count

    def estimate_probability(bigram: int) -> float:
        first, second = divmod(bigram, _ASCII_SIZE)
        first_class = _CHAR_CLASS_BY_CODE[first]
        second_class = _CHAR_CLASS_BY_CODE[second]
        class_prob = (
            (class_pair_counts[first_class, second_class] + 1)
            / (class_totals[first_class] + len(class_sizes))
            / class_sizes[second_class]
        )
        class_prob = 0.99 * class_prob + 0.01 / _ASCII_SIZE
        return (1 - _CHAR_CLASS_WEIGHT) * (counts[bigram] + class_prob) / (
            char_totals[first] + 1
        ) + _CHAR_CLASS_WEIGHT * class_prob

    return [estimate_probability(bigram) for bigram in range(_ASCII_SIZE * _ASCII_SIZE)]
