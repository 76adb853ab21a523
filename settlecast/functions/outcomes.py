"""What a market's status, result and price mean."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from settlecast.functions.arithmetic import right_closed_bin
from settlecast.settings import MIN_VOLUME

STATUSES = ("open", "closed", "finalized")
SIDES = ("yes", "no")
MIN_PRICE = 1
MAX_PRICE = 99
PAYOUT_CENTS = 100


def is_open() -> Column:
    """Whether the market still trades."""
    return col("status") == "open"


def is_settled() -> Column:
    """Whether the market is final and ended in YES or NO."""
    return (col("status") == "finalized") & col("result").isin(*SIDES)


def is_eligible(min_volume: int = MIN_VOLUME) -> Column:
    """Whether the market is settled and traded enough to learn from."""
    return is_settled() & (col("volume") >= min_volume)


def outcome_label() -> Column:
    """1 for a market that ended in YES, otherwise 0."""
    return col("result").eqNullSafe("yes").cast("int")


def implied_probability(price: str = "last_yes_price") -> Column:
    """The probability of YES that a price in cents stands for."""
    return col(price) / float(PAYOUT_CENTS)


def predicts_yes(prob: Column, inclusive: bool = False) -> Column:
    """Whether a probability predicts YES. Exactly one half does so only if ``inclusive``."""
    return prob >= 0.5 if inclusive else prob > 0.5


def price_bin(price: Column, width: int) -> Column:
    """The right-closed bin of ``width`` cents, with 0 in the first; null outside 0 to 100."""
    return when(price.between(0, PAYOUT_CENTS), right_closed_bin(price / width))
