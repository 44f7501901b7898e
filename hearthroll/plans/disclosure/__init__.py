"""Statistical disclosure control for table and microdata releases."""

from hearthroll.plans.disclosure.anonymity import k_anonymous_person_release
from hearthroll.plans.disclosure.microdata import dwelling_sample, reidentification_risk
from hearthroll.plans.disclosure.perturbation import cell_key_perturbation
from hearthroll.plans.disclosure.suppression import (
    complementary_cell_suppression,
    small_cell_suppression,
)
from hearthroll.plans.disclosure.swapping import targeted_record_swapping
from hearthroll.plans.disclosure.synthetic import synthetic_microdata_release

__all__ = [
    "cell_key_perturbation",
    "complementary_cell_suppression",
    "dwelling_sample",
    "k_anonymous_person_release",
    "reidentification_risk",
    "small_cell_suppression",
    "synthetic_microdata_release",
    "targeted_record_swapping",
]
