"""Regression models that impute a missing response from the other responses.

Every fifth dwelling is held out entirely, so members of a test household never leak into the training set.
Predictions on the holdout (``uso`` test) indicate the accuracy of the imputed values (``uso`` impute).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, floor, greatest, least, lit, when

from hearthroll.functions.numbers import is_age_in_range
from hearthroll.layout import (
    ADULT_AGE,
    EMPLOYED,
    HOUSEHOLDS,
    MAX_SCHOOLING,
    NO,
    NO_ANSWER,
    OLD_AGE,
    PERSONS,
    PRIVATE,
    YES,
)
from hearthroll.plans.homes import with_dwelling, with_household
from hearthroll.session import materialize
from hearthroll.sources.census import Census

HOLDOUT_MODULUS = 5
# Size of the hashed feature vector. Feature hashing avoids an extra pass to index the category codes.
NUM_FEATURES = 512

_INTERNET_COLUMN = "p15d_serv_internet_fija"
_PERSON_FEATURES = (
    "region",
    "sexo",
    "p25_lug_nacimiento_rec",
    "p37_alfabet",
    "area",
    "sit_fuerza_trabajo",
)
_HOUSEHOLD_FEATURES = (
    "p13_comb_cocina",
    "p15a_serv_tel_movil",
    "p15b_serv_compu",
    "p15e_serv_internet_movil",
)
_DWELLING_FEATURES = (
    "p2_tipo_vivienda",
    "p6_fuente_agua",
    "p8_serv_hig",
    "indice_hacinamiento",
)


def schooling_imputation_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict adults' years of schooling from person, household and dwelling features.

    The model is a ridge regression, fitted in a single pass over the training rows.
    """
    census = Census(spark, folder)
    schooling = col("escolaridad")
    adults = census.units(PERSONS, *_PERSON_FEATURES, "edad", "escolaridad").filter(
        is_age_in_range(ADULT_AGE)
    )
    adults = _assign_split(
        adults, schooling.between(0, MAX_SCHOOLING), schooling == NO_ANSWER
    )
    # Use five-year buckets from age 25: schooling rises every year before that and changes slowly after.
    age_bucket = when(col("edad") < 25, col("edad")).otherwise(
        col("edad") - col("edad") % 5
    )
    household_features = (*_HOUSEHOLD_FEATURES, _INTERNET_COLUMN)
    dataset = with_household(
        census, adults, household_features, _DWELLING_FEATURES
    ).select(
        *PERSONS.key,
        "uso",
        "escolaridad",
        *_PERSON_FEATURES,
        age_bucket.alias("age"),
        "hogar.*",
        "vivienda.*",
    )

    predictions = _fit_and_score(
        dataset.withColumn("label", schooling.cast("double")),
        GeneralizedLinearRegression(family="gaussian", regParam=0.001),
        categories=(*_PERSON_FEATURES, "age", *household_features, *_DWELLING_FEATURES),
        score=greatest(lit(0.0), least("prediction", lit(float(MAX_SCHOOLING)))),
        untrained=MAX_SCHOOLING / 2,
    )
    return predictions.select(
        *PERSONS.key, "uso", "escolaridad", col("score").alias("estimada")
    )


def internet_access_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that a private household has fixed internet, using logistic regression.

    Features are the household's other responses, its dwelling's, and its members' age, schooling and employment.
    """
    census = Census(spark, folder)
    response = col(_INTERNET_COLUMN)
    household_features = ("region", "area", "tipologia_hogar", *_HOUSEHOLD_FEATURES)
    households = census.units(
        HOUSEHOLDS, "tipo_operativo", _INTERNET_COLUMN, *household_features
    )
    private_households = households.filter(col("tipo_operativo") == PRIVATE)
    households = _assign_split(
        private_households, response.isin(YES, NO), response == NO_ANSWER
    )

    schooling = when(
        is_age_in_range(ADULT_AGE) & col("escolaridad").between(0, MAX_SCHOOLING),
        col("escolaridad"),
    )
    member_counts = {
        "children": count_if(is_age_in_range(0, ADULT_AGE - 1)),
        "elders": count_if(is_age_in_range(OLD_AGE)),
        "workers": count_if(col("sit_fuerza_trabajo") == EMPLOYED),
        "members": F.count("*"),
    }
    member_stats = (
        census.units(PERSONS, "edad", "escolaridad", "sit_fuerza_trabajo")
        .groupBy(*HOUSEHOLDS.key)
        .agg(
            *(
                least(count, lit(4)).alias(name)
                for name, count in member_counts.items()
            ),
            floor(avg(schooling) / 2).alias("schooling"),
        )
    )
    enriched = households.join(member_stats, list(HOUSEHOLDS.key), "left")
    dataset = with_dwelling(census, enriched, _DWELLING_FEATURES).select(
        *enriched.columns, "vivienda.*"
    )

    has_internet = when(response != NO_ANSWER, response == YES)
    predictions = _fit_and_score(
        dataset.withColumn("label", has_internet.cast("double")),
        LogisticRegression(family="binomial", regParam=0.001, maxIter=20, tol=1e-4),
        categories=(
            *household_features,
            *member_counts,
            "schooling",
            *_DWELLING_FEATURES,
        ),
        score=vector_to_array("probability")[1],
        untrained=0.5,
    )
    return predictions.select(
        *HOUSEHOLDS.key,
        "uso",
        has_internet.alias("tiene"),
        col("score").alias("probabilidad"),
    )


def _assign_split(df: DataFrame, is_labelled: Column, is_missing: Column) -> DataFrame:
    """Keep rows with a label or a missing response and add the split column ``uso``: train, test or impute."""
    is_holdout = col("id_vivienda") % HOLDOUT_MODULUS == 0
    split = when(is_missing, "impute").when(is_holdout, "test").otherwise("train")
    return df.filter(is_labelled | is_missing).withColumn("uso", split)


def _fit_and_score(
    dataset: DataFrame,
    estimator: Estimator,
    categories: Sequence[str],
    score: Column,
    untrained: float,
) -> DataFrame:
    """Fit on the training split and return the remaining rows with a ``score`` column.

    If the training split is empty, the score defaults to ``untrained``.
    """
    dataset = materialize(dataset)
    train_df = dataset.filter("uso = 'train'")
    scoring_df = dataset.filter("uso != 'train'")
    if train_df.isEmpty():
        return scoring_df.withColumn("score", lit(untrained))
    hasher = FeatureHasher(
        inputCols=list(categories),
        categoricalCols=list(categories),
        numFeatures=NUM_FEATURES,
        outputCol="features",
    )
    return (
        Pipeline(stages=[hasher, estimator])
        .fit(train_df)
        .transform(scoring_df)
        .withColumn("score", score)
    )
