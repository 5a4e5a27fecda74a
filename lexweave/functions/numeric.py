"""Column expressions for probabilities, small vectors and number formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Margins are clamped to this magnitude so probabilities never reach exactly 0 or 1.
MARGIN_LIMIT = 20.0

# Phrase scores are compared and written at this precision.
SIGNIFICANT_DIGITS = 12


def sigmoid(margin: Column) -> Column:
    """Clamp the margin and apply the logistic function. The margin must not be null."""
    clamped = F.least(F.greatest(margin, F.lit(-MARGIN_LIMIT)), F.lit(MARGIN_LIMIT))
    return 1 / (1 + F.exp(-clamped))


def log_likelihood(is_positive: Column, p: Column) -> Column:
    """Compute the log-likelihood of the observed label given positive-class probability ``p``."""
    return F.log(F.when(is_positive, p).otherwise(1 - p))


def f1_score(tp: Column, fp: Column, fn: Column) -> Column:
    """Return the F1 score, or null if there are no actual or predicted positives."""
    return F.try_divide(2 * tp, 2 * tp + fp + fn)


def laplace_smooth(count: Column, n_outcomes: Column, total: Column) -> Column:
    """Return a probability with add-one smoothing, or null if there are no outcomes."""
    return F.try_divide(count + 1, n_outcomes + total)


def pointwise_kl(p: Column, q: Column) -> Column:
    """Compute one outcome's contribution to the Kullback-Leibler divergence ``KL(p || q)``."""
    return p * F.log(p / q)


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def sum_vectors(col_name: str, size: int, times: str = "1") -> Column:
    """Sum an array column element-wise across rows, treating null arrays as zeros.

    Each array is weighted by the SQL expression ``times``.
    Using one built-in sum per element preserves code generation and map-side partial aggregation.
    """
    sum_exprs = ", ".join(
        f"coalesce(sum(`{col_name}`[{i}] * {times}), 0)" for i in range(size)
    )
    return F.expr(f"array({sum_exprs})") if size else F.array().cast("array<double>")


def round_significant(value: Column) -> Column:
    """Round a value to 12 significant digits for use as a sort key."""
    magnitude = F.greatest(F.floor(F.log10(F.abs(value))), F.lit(-290))
    scale = F.pow(F.lit(10.0), SIGNIFICANT_DIGITS - 1 - magnitude)
    return F.rint(value * scale) / scale


def format_significant(value: Column | str) -> Column:
    """Format a number with 12 significant digits and no trailing zeros."""
    formatted = F.format_string(f"%.{SIGNIFICANT_DIGITS}g", value)
    return F.regexp_replace(formatted, r"(?:\.0+|(\.\d*[1-9])0+)(?=e|$)", "$1")
