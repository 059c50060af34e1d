"""Data leakage policy: which columns are known when an order is placed."""

from collections.abc import Iterable
from typing import NamedTuple


class LeakageClassification(NamedTuple):
    """A column's classification under the leakage policy."""

    verdict: str
    known_at_placement: bool | None
    reason: str


LABEL = LeakageClassification("label", False, "The outcome to predict")
EXCLUDED = LeakageClassification(
    "excluded", False, "Settled only once the order has shipped"
)
IDENTIFIER = LeakageClassification(
    "identifier", True, "Names or dates the row; used to join and to order"
)
SAFE = LeakageClassification("safe", True, "Fixed by the basket or the address")
UNLISTED = LeakageClassification(
    "unlisted", None, "The policy does not cover this column yet"
)

# Source columns known only after an order is placed, and those known at placement time.
POST_PLACEMENT_COLUMNS = {"profit", "shipping_cost", "ship_date"}
PLACEMENT_COLUMNS = {
    "sales",
    "quantity",
    "discount",
    "total_sales",
    "total_quantity",
    "average_discount",
    "max_discount",
    "number_of_products",
    "number_of_categories",
    "market",
    "region",
    "country",
    "segment",
    "order_priority",
}


def classify_column(column: str) -> LeakageClassification:
    """Return the leakage classification of a source column, based on its exact name."""
    if column == "returned":
        return LABEL
    if column in POST_PLACEMENT_COLUMNS:
        return EXCLUDED
    if column == "order_date" or column.endswith("_id"):
        return IDENTIFIER
    return SAFE if column in PLACEMENT_COLUMNS else UNLISTED


def require_no_leakage(features: Iterable[str]) -> None:
    """Raise ``ValueError`` if ``features`` include the label or a post-placement column."""
    leaky_cols = [
        name for name in features if classify_column(name).known_at_placement is False
    ]
    if leaky_cols:
        raise ValueError(f"Not known when an order is placed: {', '.join(leaky_cols)}")
