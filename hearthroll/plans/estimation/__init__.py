"""Nonresponse weighting, donor-based and model-based imputation, and household segmentation."""

from hearthroll.plans.estimation.models import (
    internet_access_model,
    schooling_imputation_model,
)
from hearthroll.plans.estimation.nonresponse import (
    hot_deck_imputation,
    nonresponse_raking,
)
from hearthroll.plans.estimation.segments import household_segments
from hearthroll.plans.estimation.wealth import household_wealth_index

__all__ = [
    "hot_deck_imputation",
    "household_segments",
    "household_wealth_index",
    "internet_access_model",
    "nonresponse_raking",
    "schooling_imputation_model",
]
