"""Tests for secret scanning. All keys and passwords in this module are synthetic."""

import hashlib
import math
import random
import re

import pytest
from pyspark.sql import functions as F
from cohortline.llm.randomness import ENCODINGS, run_randomness_tests
from tests.llm.corpora import collect_by_id, make_documents_df

ASSIGNMENT_PATTERN = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 6),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}


def reference_candidate_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def key(encoding, seed, length):
    return "".join(random.Random(seed).choices("".join(ENCODINGS[encoding]), k=length))


def scan_tokens(spark, tokens):
    results = collect_by_id(
        make_documents_df(spark, tokens).select(
            "doc_id", run_randomness_tests(F.col("text"))
        )
    )
    return [results[doc_id][1] for doc_id in range(len(tokens))]


def test_each_randomness_test_detects_its_target_pattern(spark):
    non_random_tokens = {
        "symbols": "".join(random.Random(0).choices("07a", k=64)),
        "classes": "".join(
            random.Random(0).choices("abcdefghijklmnopqrstuvwxyzABCDEFGH", k=64)
        ),
        "runs": "".join(sorted(key("hex", 0, 64), key=str.isdigit)),
        "serial": "0123456789abcdef" * 4,
    }
    for name, result in zip(
        non_random_tokens, scan_tokens(spark, list(non_random_tokens.values()))
    ):
        assert result[name] < 1e-4 and result.p_value < 1e-3


def test_chi_squared_p_value_approximates_exact_value(spark):
    tokens = [key("hex", seed, 160) for seed in range(20)]
    for token, result in zip(tokens, scan_tokens(spark, tokens)):
        half_chi2 = (
            sum((token.count(symbol) - 10) ** 2 / 10 for symbol in "0123456789abcdef")
            / 2
        )
        lower_tail = sum(
            math.exp((7.5 + n) * math.log(half_chi2) - half_chi2 - math.lgamma(8.5 + n))
            for n in range(200)
        )
        assert (result.encoding, result.bits) == ("hex", 640)
        assert result.symbols == pytest.approx(1 - lower_tail, abs=0.005)
