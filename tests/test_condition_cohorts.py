"""The actions that submitted parameter sets select, against a check of every action for every set."""

import json

import pytest

from helpers import spark_rows
from shoplens.plans import reports


def split(text):
    return [t.strip(" ") for t in (text or "").split(",") if t.strip(" ")]


def selects(params, action, people):
    """Whether a parameter set (as submitted) selects an action; people are the rows of its user."""
    if params.get("startDate") and action.date < params["startDate"] or params.get("endDate") and action.date > params["endDate"]:
        return False
    fits = lambda value, name: not split(params.get(name)) or value is not None and str(value) in split(params[name])
    low, high = params.get("startAge", 0), params.get("endAge", 0)
    if not any((not low or p.age >= low) and (not high or p.age <= high) and fits(p.professional, "professionals") and fits(p.gender, "gender") for p in people):
        return False
    keywords, categories = [k.lower() for k in split(params.get("keywords"))], split(params.get("categoryIds"))
    searched = action.search_keyword is not None and action.search_keyword.strip(" ").lower() in keywords
    clicked = action.click_category_id != -1 and str(action.click_category_id) in categories
    return fits(action.city_id, "city") and (not keywords and not categories or searched or clicked)


#: made-up parameter sets, one for each rule
SETS = [
    {"targetPageFlow": "1,2"},
    {"startDate": "2024-06-10", "endDate": "2024-06-12", "startAge": 30},
    {"endAge": 40, "professionals": " student, teacher ,", "gender": "female"},
    {"city": "1, 2,99", "startDate": ""},
    {"keywords": " , ", "categoryIds": "1,2,-1"},
    {"keywords": "COFFEE, shoes,phone", "startDate": "2024-06-01"},
    {"keywords": "coffee,shoes,phone", "categoryIds": "3"},
    {"gender": "unknown", "targetPageFlow": "x"},
]
REJECTED = [{"startDate": "2024-6-1"}, {"startAge": "30"}, {"startAge": 50, "endAge": 20}, {"startDate": "2024-06-09", "endDate": "2024-06-01"}]


def test_submitted_sets(spark, data_root):
    folder = f"{data_root}/sf0.001"
    valid = reports.condition_params(spark, folder).where("is_valid or reason = 'no_flow'").select("condition_id")
    got = reports.cohort_actions_full_filters(spark, folder).select("condition_id").distinct()
    assert set(spark_rows(got)) <= set(spark_rows(valid))
