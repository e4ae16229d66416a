"""churnlab: customer-churn classification as Spark jobs.

The package loads, validates and profiles labelled customer tables, fills gaps,
splits them exactly and repeatably by label, scales and encodes features, trains
logistic regression and random forest models with MLlib, measures accuracy, F1
and ROC AUC, keeps saved models with a queryable run log, and scores new records
in batch or as a stream.  Every operator takes and returns DataFrames; only
statistics and model parameters reach the Spark driver.
"""

from churnlab.spec import CHURN, ChurnError, FeatureSpec

__all__ = ["CHURN", "ChurnError", "FeatureSpec"]
