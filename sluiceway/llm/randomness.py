"""Statistical randomness tests for short tokens, implemented as column expressions.

Each test returns a p-value under the null hypothesis that the token's symbols are drawn independently and
uniformly from its encoding's alphabet. Generated keys pass; words, paths and counters don't.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluiceway.functions.arrays import let

_UPPER = string.ascii_uppercase
_LOWER = string.ascii_lowercase
_DIGITS = string.digits
_CHAR_CLASS_RUN_PATTERN = "[A-Z]+|[a-z]+|[0-9]+|[^A-Za-z0-9]+"
_MIN_P_VALUE = 1e-100

# Scale and polynomial coefficients for the normal tail approximation (Abramowitz and Stegun, formula 26.2.17).
_TAIL_SCALE = 0.2316419
_TAIL_COEFFICIENTS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


@dataclass(frozen=True)
class Encoding:
    """An alphabet split into character classes. A token must contain a symbol from each of the first two."""

    name: str
    classes: Sequence[str]

    @property
    def alphabet(self) -> str:
        """All symbols, ordered by value."""
        return "".join(self.classes)

    def fits(self, token: Column) -> Column:
        """Return whether the token matches this encoding."""
        return token.rlike(
            f"^(?=.*?[{self.classes[0]}])(?=.*?[{self.classes[1]}])[{self.alphabet}]+$"
        )

    def chance_of_one_class(self, num_symbols: int) -> float:
        """Return the probability that ``num_symbols`` random symbols all belong to the same character class."""
        return sum(
            (len(char_class) / len(self.alphabet)) ** num_symbols
            for char_class in self.classes
        )


# Ordered by increasing alphabet size. Plain words and plain numbers match none of these.
ENCODINGS = (
    Encoding("hex", (_DIGITS, "abcdef")),
    Encoding("hex", (_DIGITS, "ABCDEF")),
    Encoding("base32", (_UPPER, "234567")),
    Encoding("base36", (_DIGITS, _LOWER)),
    Encoding("base36", (_DIGITS, _UPPER)),
    Encoding("base62", (_UPPER, _LOWER, _DIGITS)),
    Encoding("base64", (_UPPER, _LOWER, _DIGITS, "+/")),
    Encoding("base64", (_UPPER, _LOWER, _DIGITS, "_-")),
)


def score_randomness(token: Column) -> Column:
    """Return the smallest matching ``encoding`` and the three tests' combined ``p_value``, or null if none matches."""

    def run_tests(bound_token: Column, encoding: Column) -> Column:
        p_values = (
            uniformity_test(bound_token, encoding["alphabet"]),
            runs_test(bound_token, encoding["pair_alike"], encoding["triple_alike"]),
            serial_correlation_test(bound_token, encoding["alphabet"]),
        )
        result = F.struct(
            encoding["name"].alias("encoding"),
            _fisher_combined_p_value(p_values).alias("p_value"),
        )
        return F.when(encoding.isNotNull(), result)

    return let(
        token,
        lambda bound_token: let(
            _infer_encoding(bound_token),
            lambda encoding: run_tests(bound_token, encoding),
        ),
    )


def uniformity_test(token: Column, alphabet: Column) -> Column:
    """Return Pearson's chi-squared p-value for uniform symbol frequencies (Wilson-Hilferty approximation)."""
    length = F.length(token).cast("double")
    alphabet_size = F.length(alphabet)
    sum_squared_counts = F.aggregate(
        F.split(alphabet, ""),
        F.lit(0.0),
        lambda acc, symbol: acc + (length - F.length(F.replace(token, symbol))) ** 2,
    )
    chi_squared = sum_squared_counts * alphabet_size / length - length
    variance = 2 / (9 * (alphabet_size - 1))
    return _normal_upper_tail(
        (F.cbrt(chi_squared / (alphabet_size - 1)) - (1 - variance)) / F.sqrt(variance)
    )


def runs_test(
    token: Column, p_same_class_pair: Column, p_same_class_triple: Column
) -> Column:
    """Return the two-sided p-value for the number of runs of uppercase, lowercase, digit and other characters."""
    num_pairs = F.length(token) - 1
    num_transitions = F.regexp_count(token, F.lit(_CHAR_CLASS_RUN_PATTERN)) - 1
    variance = num_pairs * p_same_class_pair * (1 - p_same_class_pair) + 2 * (
        num_pairs - 1
    ) * (p_same_class_triple - p_same_class_pair**2)
    return 2 * _normal_upper_tail(
        F.abs(num_transitions - num_pairs * (1 - p_same_class_pair)) / F.sqrt(variance)
    )


def serial_correlation_test(token: Column, alphabet: Column) -> Column:
    """Return the two-sided p-value for the lag-1 autocorrelation of the symbol values."""
    alphabet_size = F.length(alphabet)
    centred = F.transform(
        F.split(token, ""),
        lambda symbol: F.position(symbol, alphabet) - (alphabet_size + 1) / 2,
    )

    def sum_lagged_products(values: Column) -> Column:
        products = F.transform(
            values,
            lambda value, i: value * F.coalesce(F.get(values, i + 1), F.lit(0.0)),
        )
        return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)

    stddev = (alphabet_size**2 - 1) / 12 * F.sqrt(F.length(token) - 1)
    return 2 * _normal_upper_tail(F.abs(let(centred, sum_lagged_products)) / stddev)


def _infer_encoding(token: Column) -> Column:
    def to_struct(encoding: Encoding) -> Column:
        return F.struct(
            F.lit(encoding.name).alias("name"),
            F.lit(encoding.alphabet).alias("alphabet"),
            F.lit(encoding.chance_of_one_class(2)).alias("pair_alike"),
            F.lit(encoding.chance_of_one_class(3)).alias("triple_alike"),
        )

    return F.coalesce(
        *[F.when(encoding.fits(token), to_struct(encoding)) for encoding in ENCODINGS]
    )


def _fisher_combined_p_value(p_values: Sequence[Column]) -> Column:
    """Combine independent p-values with Fisher's method, using the closed form of its chi-squared tail."""

    def chi_squared_tail(neg_log_sum: Column) -> Column:
        series = sum(
            neg_log_sum**power / math.factorial(power) for power in range(len(p_values))
        )
        return F.greatest(F.exp(-neg_log_sum) * series, F.lit(_MIN_P_VALUE))

    return let(
        -sum(F.log(F.greatest(p, F.lit(_MIN_P_VALUE))) for p in p_values),
        chi_squared_tail,
    )


def _normal_upper_tail(z_score: Column) -> Column:
    """Return the probability that a standard normal variable exceeds ``z_score``."""

    def approximate_tail(z: Column) -> Column:
        t = 1 / (1 + _TAIL_SCALE * F.abs(z))
        polynomial = reduce(
            lambda acc, coefficient: (acc + coefficient) * t,
            reversed(_TAIL_COEFFICIENTS),
            F.lit(0.0),
        )
        tail_probability = F.exp(-z * z / 2) / math.sqrt(2 * math.pi) * polynomial
        return F.abs((z < 0).cast("double") - tail_probability)

    return let(z_score, approximate_tail)
