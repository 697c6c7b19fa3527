"""Statistical tests of whether a token is uniformly random over its alphabet, as column expressions."""

import math
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortline.functions.columns import literal
from cohortline.llm.frames import let

# Key encodings, smallest alphabet first, as (digits and symbols, uppercase, lowercase). None is purely
# alphabetic, so an ordinary word is tested against base62, where its lack of digits and uppercase stands out.
ENCODINGS = {
    "decimal": (digits, "", ""),
    "hex": (digits, "", "abcdef"),
    "upper_hex": (digits, "ABCDEF", ""),
    "base32": ("234567", ascii_uppercase, ""),
    "base36": (digits, "", ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase, ""),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (digits + "+/", ascii_uppercase, ascii_lowercase),
}
_CHAR_CLASS_PATTERNS = ("[^A-Za-z]+", "[A-Z]+", "[a-z]+")
_MIN_P_VALUE = 1e-300


def _detect_encoding(token: Column) -> Column:
    """Return the smallest matching encoding, with the probabilities that two and three symbols share a class."""
    candidates = []
    for name, char_classes in ENCODINGS.items():
        alphabet = "".join(char_classes)
        class_probs = [len(symbols) / len(alphabet) for symbols in char_classes]
        same_class_probs = {
            "two": sum(prob**2 for prob in class_probs),
            "three": sum(prob**3 for prob in class_probs),
        }
        fields = {
            "label": name,
            "alphabet": alphabet,
            "shares": class_probs,
            **same_class_probs,
        }
        digit_lookahead = "" if all(char_classes) else "(?=.*[0-9])"
        encoding = literal(
            fields,
            "label string, alphabet string, shares array<double>, two double, three double",
        )
        candidates.append(
            F.when(token.rlike(f"^{digit_lookahead}[{alphabet}]+$"), encoding)
        )
    return F.coalesce(*candidates)


def _two_sided_p_value(z: Column) -> Column:
    """Approximate the two-sided p-value of a z-score to within 0.3% (Borjesson and Sundberg, 1979)."""

    def tail_probability(abs_z: Column) -> Column:
        density = F.exp(-abs_z * abs_z / 2) / math.sqrt(2 * math.pi)
        return F.least(
            F.lit(1.0),
            2 * density / (0.661 * abs_z + 0.339 * F.sqrt(abs_z * abs_z + 5.51)),
        )

    return let(F.abs(z), tail_probability)


def _chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Approximate the upper-tail probability (Wilson-Hilferty). Return 1 for zero degrees of freedom."""
    variance = F.try_divide(F.lit(2 / 9), dof)
    z = (F.cbrt(F.try_divide(statistic, dof)) - 1 + variance) / F.sqrt(variance)
    p_value = let(z, lambda z: 0.5 + F.signum(z) * (_two_sided_p_value(z) - 1) / 2)
    return F.coalesce(p_value, F.lit(1.0))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _symbol_uniformity(token: Column, length: Column, encoding: Column) -> Column:
    alphabet_size = F.length(encoding.alphabet)
    counts = F.transform(
        F.split(encoding.alphabet, ""),
        lambda symbol: length - F.length(F.replace(token, symbol)),
    )
    sum_of_squares = _array_sum(F.transform(counts, lambda count: F.pow(count, 2)))
    return _chi_squared_tail(
        sum_of_squares * alphabet_size / length - length, alphabet_size - 1
    )


def _class_uniformity(token: Column, length: Column, encoding: Column) -> Column:
    """Run a chi-squared test on character classes, which has power even for tokens shorter than their alphabet."""
    counts = F.array(
        *[
            length - F.length(F.regexp_replace(token, pattern, ""))
            for pattern in _CHAR_CLASS_PATTERNS
        ]
    )
    terms = F.zip_with(
        counts,
        encoding.shares,
        lambda count, prob: F.try_divide(F.pow(count, 2), prob * length),
    )
    return let(
        F.array_compact(terms),
        lambda terms: _chi_squared_tail(_array_sum(terms) - length, F.size(terms) - 1),
    )


def _runs(token: Column, length: Column, encoding: Column) -> Column:
    """Return the p-value of a runs test on the number of transitions between character classes."""
    transitions = F.regexp_count(token, F.lit("|".join(_CHAR_CLASS_PATTERNS))) - 1
    p_pair, p_triple = encoding.two, encoding.three
    variance = (length - 1) * p_pair * (1 - p_pair) + 2 * (length - 2) * (
        p_triple - p_pair * p_pair
    )
    return _two_sided_p_value(
        F.coalesce(
            F.try_divide(transitions - (length - 1) * (1 - p_pair), F.sqrt(variance)),
            F.lit(0.0),
        )
    )


def _serial_correlation(token: Column, length: Column, encoding: Column) -> Column:
    """Return the p-value of a lag-1 autocorrelation test on the symbols' alphabet indices."""
    size = F.length(encoding.alphabet)
    centred = F.transform(
        F.split(token, ""),
        lambda symbol: F.instr(encoding.alphabet, symbol) - (size + 1) / 2,
    )

    def sum_lag_products(values: Column) -> Column:
        return _array_sum(
            F.transform(
                values,
                lambda value, i: value * F.coalesce(F.get(values, i + 1), F.lit(0)),
            )
        )

    return _two_sided_p_value(
        let(centred, sum_lag_products)
        / ((size * size - 1) / 12)
        / F.sqrt(F.greatest(length - 1, F.lit(1)))
    )


def _fisher_combined_p_value(p_values: list[Column]) -> Column:
    """Combine p-values with Fisher's method, whose chi-squared tail probability is a finite sum."""

    def tail_probability(half_statistic: Column) -> Column:
        return F.exp(-half_statistic) * sum(
            F.pow(half_statistic, k) / math.factorial(k) for k in range(len(p_values))
        )

    return let(
        -sum(F.log(F.greatest(p_value, F.lit(_MIN_P_VALUE))) for p_value in p_values),
        tail_probability,
    )


def run_randomness_tests(token: Column) -> Column:
    """Return a struct of the token's ``encoding`` and ``bits``, each test's p-value, and the combined ``p_value``.

    The null hypothesis is that the token is random. The token may contain letters, digits and the
    symbols of standard or URL-safe base64.
    """
    tests = {
        "symbols": _symbol_uniformity,
        "classes": _class_uniformity,
        "runs": _runs,
        "serial": _serial_correlation,
    }

    def run_tests(token: Column, encoding: Column) -> Column:
        length = F.octet_length(token).cast("double")
        results = F.struct(
            encoding.label.alias("encoding"),
            (length * F.log2(F.length(encoding.alphabet))).alias("bits"),
            *[
                test(token, length, encoding).alias(name)
                for name, test in tests.items()
            ],
        )
        return let(
            results,
            lambda results: results.withField(
                "p_value", _fisher_combined_p_value([results[name] for name in tests])
            ),
        )

    return let(
        F.translate(token, "-_", "+/"),
        lambda token: let(
            _detect_encoding(token), lambda encoding: run_tests(token, encoding)
        ),
    )
