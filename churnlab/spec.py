"""Feature roles of a churn table and the error codes jobs raise."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class FeatureSpec:
    """Names and roles of a labelled table's columns.

    ``numeric`` lists the numeric features in model order; ``doubles`` names the
    ones stored as floating point (these may hold NaN).  ``table_order`` is the
    order of the nine features as they appear in the stored table and in
    validation reports.
    """

    id_col: str
    numeric: tuple[str, ...]
    doubles: tuple[str, ...]
    categorical: tuple[str, ...]
    label: str
    table_order: tuple[str, ...]

    @property
    def features(self) -> tuple[str, ...]:
        """Features in model order: numerics first, then categoricals."""
        return self.numeric + self.categorical

    @property
    def integers(self) -> tuple[str, ...]:
        return tuple(c for c in self.numeric if c not in self.doubles)

    def kind(self, name: str) -> str:
        """'double', 'integer' or 'string' for a feature name."""
        if name in self.doubles:
            return "double"
        if name in self.numeric:
            return "integer"
        return "string"


# The churn table: six numeric features (autopay_enabled is treated as numeric,
# so it is scaled although it is 0/1), three categoricals and a 0/1 label.
CHURN = FeatureSpec(
    id_col="record_id",
    numeric=(
        "monthly_fee",
        "usage_hours",
        "support_requests",
        "account_age_months",
        "failed_payments",
        "autopay_enabled",
    ),
    doubles=("monthly_fee", "usage_hours"),
    categorical=("region", "device_type", "payment_method"),
    label="churn",
    table_order=(
        "monthly_fee",
        "usage_hours",
        "support_requests",
        "account_age_months",
        "failed_payments",
        "region",
        "device_type",
        "payment_method",
        "autopay_enabled",
    ),
)

# Error codes a job reports, as the scoring and training service answers them.
VALIDATION_ERROR = "validation_error"
DATA_ERROR = "data_error"
EMPTY_DATASET = "empty_dataset"
MODEL_NOT_TRAINED = "model_not_trained"


class ChurnError(Exception):
    """A job failure with one of the service's error codes."""

    def __init__(self, code: str, message: str):
        super().__init__(f"{code}: {message}")
        self.code = code
        self.message = message
