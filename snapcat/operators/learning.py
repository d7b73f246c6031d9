"""Models over the dump and the catalog, built with Spark MLlib.

Training and scoring are distributed MLlib estimators; only model
coefficients and cluster centres (small, bounded by the feature and cluster
counts) live on the driver.  Words and tags are hashed into a fixed number of
features, so no vocabulary is collected and none is cut.
"""

from __future__ import annotations

from math import isclose

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, Imputer, RegexTokenizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapcat.functions.tags import split_tags
from snapcat.functions.text import parse_decimal

ECO_NUMBERS = ("energy_kcal_100g", "fat_100g", "saturated_fat_100g", "carbohydrates_100g", "sugars_100g",
               "proteins_100g", "nutrition_score_fr_100g")
#: Features that categories and tags are hashed into.
TAG_FEATURES = 1 << 14


def eco_features(dump: DataFrame) -> DataFrame:
    """Model inputs for the eco score: category and tags, each marked with its kind, and parsed nutrients; ``label`` when known."""
    eco = parse_decimal("ecoscore_score")

    def marked(kind: str, tags):
        return F.transform(F.coalesce(F.filter(tags, lambda t: t != ""), F.array().cast("array<string>")),
                           lambda t: F.concat(F.lit(kind), t))

    return dump.select(
        "code",
        F.concat(F.array(F.concat(F.lit("main "), F.coalesce(F.nullif(F.col("main_category"), F.lit("")), F.lit("(none)")))),
                 marked("label ", split_tags("labels_tags")), marked("category ", split_tags("categories_tags"))).alias("tags"),
        *[parse_decimal(c).alias(c) for c in ECO_NUMBERS],
        F.when((eco >= 0) & (eco <= 100), eco).alias("label"),
    )


def fit_ecoscore(labeled: DataFrame) -> PipelineModel:
    """Fit a regularized linear model of the eco score on hashed category and tags, and nutrients."""
    imputed = [f"{c}_i" for c in ECO_NUMBERS]
    stages = [
        HashingTF(inputCol="tags", outputCol="tag_vec", binary=True, numFeatures=TAG_FEATURES),
        Imputer(inputCols=list(ECO_NUMBERS), outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=["tag_vec", *imputed], outputCol="features",
                        handleInvalid="keep"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.05, elasticNetParam=0.0,
                         maxIter=30, solver="l-bfgs"),
    ]
    return Pipeline(stages=stages).fit(labeled)


def predict_ecoscore(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """(code, predicted_ecoscore) clipped to 0..100."""
    scored = model.transform(rows)
    return scored.select("code", F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(100.0))
                         .alias("predicted_ecoscore"))


def name_features(dump: DataFrame, tag: str = "en:chocolates") -> DataFrame:
    """Product names with ``label`` 1.0/0.0 when categorized, NULL when not."""
    has = F.array_contains(split_tags("categories_tags"), tag)
    return dump.filter(F.col("product_name").isNotNull() & (F.col("product_name") != "")).select(
        "code", "product_name", F.when(F.col("categories_tags").isNotNull(), has.cast("double")).alias("label"))


def fit_name_classifier(labeled: DataFrame) -> PipelineModel:
    """Logistic regression on the hashed, IDF-weighted words of the name (letters and digits, any script)."""
    stages = [
        RegexTokenizer(inputCol="product_name", outputCol="words", pattern=r"[^\p{L}\p{N}%]+", toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 16),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
    ]
    return Pipeline(stages=stages).fit(labeled)


def classify_names(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """(code, product_name, is_chocolate)."""
    return model.transform(rows).select("code", "product_name", (F.col("prediction") == 1.0).alias("is_chocolate"))


NUTRIENT_AXES = ("energy_kcal_100g", "fat_100g", "saturated_fat_100g", "carbohydrates_100g", "sugars_100g",
                 "proteins_100g")
CENTRE_SCHEMA = ("cluster int, c_energy double, c_fat double, c_saturated_fat double, c_carbohydrates double, "
                 "c_sugars double, c_proteins double")
CLUSTER_SCHEMA = "code string, " + CENTRE_SCHEMA


def nutrient_clusters(rows: DataFrame, k: int = 8, seed: int = 7, max_rounds: int = 1000) -> DataFrame:
    """Assign every point to one of ``k`` clusters by its unscaled nutrient vector.

    MLlib k-means (k-means|| start) finds the centres; then Lloyd rounds are
    run as Spark aggregations until no centre moves by more than rounding, so
    that every point's centre is its nearest and every centre is the mean of its
    points.  Each round moves only ``k`` centres (a bounded broadcast) and one
    grouped aggregation.  Fails if centres still move after ``max_rounds``.
    """
    pts = rows.filter(F.col("code").isNotNull()).select("code", *NUTRIENT_AXES).dropna(subset=list(NUTRIENT_AXES))
    spark = rows.sparkSession
    pts = pts.persist()
    # k-means needs at least k distinct points; with fewer, each distinct point is its own cluster.
    k = min(k, pts.select(*NUTRIENT_AXES).distinct().limit(k).count())
    if k == 0:
        pts.unpersist()
        return spark.createDataFrame([], CLUSTER_SCHEMA)
    vec = VectorAssembler(inputCols=list(NUTRIENT_AXES), outputCol="features").transform(pts)
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.0, featuresCol="features").fit(vec)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    try:
        for _ in range(max_rounds):
            assigned = _assign(pts, centres)
            # k rows: one mean per cluster.
            means = (assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in NUTRIENT_AXES])
                     .collect())
            new = [list(c) for c in centres]
            for r in means:
                new[r["cluster"]] = [float(r[c]) for c in NUTRIENT_AXES]
            # Means over many tasks differ in their last digits from run to run.
            if all(isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) for one, other in zip(new, centres) for a, b in zip(one, other)):
                break
            centres = new
        else:
            raise RuntimeError(f"cluster centres still move after {max_rounds} rounds")
        table = spark.createDataFrame([(i, *c) for i, c in enumerate(centres)], CENTRE_SCHEMA)
        return _assign(pts, centres).select("code", "cluster").join(F.broadcast(table), "cluster").select(
            "code", "cluster", "c_energy", "c_fat", "c_saturated_fat", "c_carbohydrates", "c_sugars", "c_proteins")
    finally:
        pts.unpersist()


def _assign(pts: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Nearest centre (squared Euclidean distance, lowest index on ties) as column ``cluster``."""
    dists = [
        sum(((F.col(c) - F.lit(v)) * (F.col(c) - F.lit(v)) for c, v in zip(NUTRIENT_AXES, centre)), F.lit(0.0))
        for centre in centres
    ]
    best = F.array_min(F.array(*[F.struct(d.alias("d"), F.lit(i).alias("i")) for i, d in enumerate(dists)]))
    return pts.withColumn("cluster", best["i"])
