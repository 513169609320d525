"""Statistical randomness tests for tokens, implemented as column expressions.

A token is decoded into digits using the first alphabet that contains all its characters. Three
statistics measure how far those digits are from independent and uniform: chi-squared over the
alphabet, a runs test around the alphabet's midpoint, and lag-1 serial correlation.

For a randomly generated key, their sum is approximately chi-squared regardless of length. For
words, identifiers and paths it grows with every character. Ordinary text is the null hypothesis, so
a small p-value means a token is *too uniform to be ordinary text*. The test has low power on short
tokens.
"""

from math import pi, sqrt
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabledger.llm.expressions import let, total

_LETTERS = ascii_uppercase + ascii_lowercase

# Encodings are tried in this order, so that plain words are not misclassified as base 32 or 36.
ALPHABETS = {
    "decimal": digits,
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "letters": _LETTERS,
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": _LETTERS + digits,
    "base64": _LETTERS + digits + "+/",
    "base64url": _LETTERS + digits + "-_",
}

# How much each character of ordinary text adds to the combined statistic. This value is typical of
# mixed-case identifiers in source code, which are closest to random; words and paths add 2 to 3.
ORDINARY_EXCESS = 1.5


def detect_encoding(token: Column) -> Column:
    """Return the name of the first alphabet containing all of the token's characters, or null."""
    return F.coalesce(
        *(
            F.when(F.btrim(token, F.lit(chars)) == "", name)
            for name, chars in ALPHABETS.items()
        )
    )


def uniformity(values: Column, base: Column) -> Column:
    """Return Pearson's chi-squared statistic for the frequencies of digits 0 to ``base`` - 1."""
    length = F.size(values)

    def squared_count(digit: Column) -> Column:
        return (length - F.size(F.array_remove(values, digit))) ** 2

    sum_of_squares = total(
        F.transform(F.array_distinct(values), squared_count), "double"
    )
    return base * sum_of_squares / length - length


def _serial_correlation_score(standardised: Column) -> Column:
    """Sum the products of adjacent values, scaled to be standard normal under independence."""

    def compute_z_score(items: Column) -> Column:
        products = F.transform(
            items, lambda x, i: x * F.zeroifnull(F.get(items, i - 1))
        )
        return total(products, "double") / F.sqrt(F.size(items) - 1)

    return let(standardised, compute_z_score)


def runs(values: Column, base: Column) -> Column:
    """Return the z-score of the number of runs below and above the alphabet's midpoint."""
    return -_serial_correlation_score(
        F.transform(values, lambda value: F.signum(value - (base - 1) / 2))
    )


def serial_correlation(values: Column, base: Column) -> Column:
    """Return the z-score of the lag-1 serial correlation of the digits."""
    stddev = F.sqrt((base * base - 1) / 12)
    return _serial_correlation_score(
        F.transform(values, lambda value: (value - (base - 1) / 2) / stddev)
    )


def normal_cdf(z_score: Column) -> Column:
    """Approximate the standard normal CDF (Abramowitz and Stegun, 26.2.16)."""

    def evaluate_cdf(z: Column) -> Column:
        t = 1 / (1 + 0.33267 * F.abs(z))
        series = 0.4361836 * t - 0.1201676 * t**2 + 0.937298 * t**3
        tail = F.exp(-z * z / 2) / sqrt(2 * pi) * series
        return F.when(z < 0, tail).otherwise(1 - tail)

    return let(z_score, evaluate_cdf)


def ordinary_p_value(token: Column, encoding: Column) -> Column:
    """Return the probability that ordinary text of the token's length looks at least as random.

    For ordinary text, the combined statistic is noncentral chi-squared and its square root is
    approximately normal.
    """

    def compute_z_score(values: Column, base: Column) -> Column:
        independence_stat = (
            runs(values, base) ** 2 + serial_correlation(values, base) ** 2
        )
        dof = (base - 1) + 1 + 1
        noncentrality = ORDINARY_EXCESS * F.size(values)
        variance = (dof + 2 * noncentrality) / (2 * (dof + noncentrality))
        mean = F.sqrt(dof + noncentrality - variance)
        return (F.sqrt(uniformity(values, base) + independence_stat) - mean) / F.sqrt(
            variance
        )

    def score_token(alphabet: Column) -> Column:
        values = F.transform(
            F.split(token, ""), lambda char: F.position(char, alphabet) - 1
        )
        return let(
            F.length(alphabet),
            lambda base: let(values, lambda items: compute_z_score(items, base)),
        )

    alphabets = F.create_map(
        *(F.lit(part) for entry in ALPHABETS.items() for part in entry)
    )
    return normal_cdf(let(alphabets[encoding], score_token))
