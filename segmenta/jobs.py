"""Runnable jobs: one function per published query, each taking
``(spark, base_dir)`` where ``base_dir`` holds the project's Parquet tables
(``case_reports``, ``case_file_lines``, ``catalog_codes``, ``kmodes_models``,
``kmeans_models``). Each returns a DataFrame; jobs whose purpose includes
writing (landing, exports, saved models, quarantines) also write under the
shared work folder (see :func:`segmenta.sources.tables.work_dir`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from segmenta.functions import binary_flag, parse_onset, strip_ws
from segmenta.operators import categorical as cat
from segmenta.operators import (
    cleaning, features, kmeans, kmodes, matching, merge, profiles, reports, row_ids, sampling, validation,
    versions,
)
from segmenta.operators import segment_history as history
from segmenta.plans import categorical as categorical_plan
from segmenta.plans import numeric as numeric_plan
from segmenta.plans import mixed, refresh, selection
from segmenta.schema import (
    AGE, CASE_ID, COHORT_ALL, COHORT_DEATHS, CATEGORICALS, COMORBIDITY_FLAGS, COMORBIDITY_SCORE, DEATH_FROM_ADMISSION,
    DEATH_FROM_ONSET, DELAY, DELAY_RANGE, FEATURES, FLAGS, ONSET, REPORTED_DELAY, SEVERITY_SCORE,
)
from segmenta.sources import delimited, files, split_records
from segmenta.streaming import feed as stream_feed
from segmenta.sources.tables import (
    CASE_FILE_LINES, CASE_REPORTS, CATALOG_CODES, KMEANS_MODELS, KMODES_MODELS, count_rows, materialize, read_feed,
    read_table, state_dir, table_path, work_dir,
)


# ---------------------------------------------------------------- inputs

def _current(spark: SparkSession, base_dir: str) -> DataFrame:
    return versions.analysis_cases(read_feed(spark, base_dir))


def _catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, CATALOG_CODES)


def _clean(spark: SparkSession, base_dir: str, keep=(), trim_state: bool = False) -> DataFrame:
    current = _current(spark, base_dir)
    if trim_state:
        current = current.withColumn("ENTIDAD_RES", strip_ws("ENTIDAD_RES"))
    return cleaning.clean_case_records(current, keep=keep)


def _feature_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.feature_rows(_clean(spark, base_dir))


def _prepared_rows(spark: SparkSession, base_dir: str, keep=()) -> DataFrame:
    """Feature rows written once to the shared checkpoint folder, for jobs that
    make several passes (medians, moments, fits): later passes read this small
    table instead of re-deriving current cases from the feed."""
    rows = cleaning.feature_rows(_clean(spark, base_dir, keep=keep, trim_state=bool(keep)))
    return materialize(rows)


def _recoded(spark: SparkSession, base_dir: str, keep=()) -> DataFrame:
    return cat.recode_categoricals(_current(spark, base_dir), _catalog(spark, base_dir), keep=keep)


# ---------------------------------------------------------------- feed versions

def _merged_cases(spark: SparkSession, base_dir: str, out_dir: str, files_per_run: int | None) -> DataFrame:
    store = merge.case_store(spark, out_dir)
    feed = read_feed(spark, base_dir)
    if files_per_run:
        merge.merge_in_runs(store, feed, f"{out_dir}/quarantine", files_per_run)
    else:
        merge.merge_files(store, feed, f"{out_dir}/quarantine")
    cases = merge.current_table(store)
    return versions.current_cases(feed) if cases is None else cases


def current_cases(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One current row per case, with the number of versions and the first update
    date: merges source files not merged before into a lasting table, and rows
    without a case id into its quarantine."""
    out_dir = out_dir or work_dir(spark, base_dir, "current_cases")
    return _merged_cases(spark, base_dir, out_dir, None)


def current_case_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per current case: which delivery the kept version came from, how many
    conflicting rows tied with it, and how many spellings its id had."""
    return versions.current_case_lineage(read_feed(spark, base_dir))


def case_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which reported fields changed in each new version of a case."""
    return versions.case_change_log(read_feed(spark, base_dir))


def case_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every case's past as validity periods, to restore the case table of any earlier day."""
    return versions.case_history(read_feed(spark, base_dir))


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows loaded after a newer version of the same case."""
    return versions.late_arrivals(read_feed(spark, base_dir))


def duplicate_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of exactly re-sent feed rows."""
    return versions.duplicate_deliveries(read_feed(spark, base_dir))


def case_counts_by_update(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, distinct cases and new cases per publication date."""
    return versions.case_counts_by_update(read_feed(spark, base_dir))


# ---------------------------------------------------------------- cleaning

def parse_case_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Onset, admission and death dates of every current case, strictly parsed."""
    return cleaning.parse_case_dates(_current(spark, base_dir))


def scrub_ages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw age text, its scrubbed number and whether it is in 0..120."""
    return cleaning.scrub_ages(_current(spark, base_dir))


def record_filter_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the plausibility filters keep each current case, and why not."""
    return cleaning.record_filter_audit(_current(spark, base_dir))


def case_day_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Signed day counts between onset, admission and death of every current case."""
    return cleaning.case_day_intervals(_current(spark, base_dir))


def binarize_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twelve coded yes/no flags of every current case as 1, 0 or NULL."""
    return cleaning.binarize_flags(_current(spark, base_dir))


def comorbidity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comorbidity and severity scores and known-comorbidity counts per case."""
    return cleaning.comorbidity_scores(_current(spark, base_dir))


def clean_case_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned working table of current cases."""
    return _clean(spark, base_dir)


def assign_row_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap-free row ids over cleaned cases in case_id order."""
    return row_ids.with_row_id(_clean(spark, base_dir).select(CASE_ID), CASE_ID)


def null_delay_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Onset-to-admission delays outside -30..400 days blanked, rows kept."""
    return cleaning.null_delay_outliers(_clean(spark, base_dir))


def recode_categoricals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sex and three comorbidity flags recoded to catalog labels."""
    return _recoded(spark, base_dir)


# ---------------------------------------------------------------- features

def death_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deceased cleaned cases with their four clustering features."""
    return _feature_rows(spark, base_dir).where(F.col("died")).select(CASE_ID, *FEATURES)


def feature_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cohort: which features have values and whether two or more remain."""
    return features.feature_coverage(_feature_rows(spark, base_dir))


def feature_diagnostics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cohort and feature: rows, non-NULL count and mean before imputation."""
    return features.feature_diagnostics(_feature_rows(spark, base_dir))


def impute_feature_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features with NULL filled by the cohort's exact lower median."""
    return features.impute_feature_medians(_prepared_rows(spark, base_dir))


def approx_feature_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate per-cohort feature medians with exact non-NULL counts."""
    return features.approx_cohort_medians(_feature_rows(spark, base_dir))


def standardize_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-cohort z-scores of the imputed features."""
    return features.standardize_features(_prepared_rows(spark, base_dir))


def _z_all(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = _prepared_rows(spark, base_dir)
    return features.FeatureScaler.fit(rows).transform(rows)


def pca_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two leading principal components of the A1 cohort's z-scores."""
    return features.pca_projection(_z_all(spark, base_dir), ["z_" + f for f in FEATURES])


def feature_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairwise Pearson correlations of the cleaned numeric attributes per cohort."""
    return features.feature_correlations(_clean(spark, base_dir))


def sample_cases_hashed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeatable 8% (seed 777) hash sample of the A1 cohort's z-scores."""
    return sampling.hashed_sample(_z_all(spark, base_dir), CASE_ID, 0.08, 777)


def sample_to_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recoded current cases sampled down to about 100,000 (seed 2025)."""
    return sampling.sample_to_target(_recoded(spark, base_dir), CASE_ID, 100_000, 2025)


def stratified_case_sample(spark: SparkSession, base_dir: str, target: int = 100_000, seed: int = 2025) -> DataFrame:
    """A sample of exact size from the recoded current cases, with every pattern in proportion."""
    return sampling.stratified_sample(materialize(_recoded(spark, base_dir)), CATEGORICALS, CASE_ID, target, seed)


# ---------------------------------------------------------------- categorical statistics

def categorical_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted distinct patterns of the four recoded attributes."""
    return cat.categorical_patterns(_recoded(spark, base_dir))


def categorical_projection(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every current case placed on two axes by its recoded attributes, to draw categorical
    segments; the numbers of the levels on both axes are written as a table."""
    recoded = materialize(_recoded(spark, base_dir))
    axes = cat.level_axes(recoded.groupBy(*CATEGORICALS).agg(F.count(F.lit(1)).alias("n")))
    levels = [(attribute, level, *place) for (attribute, level), place in axes.items()]
    (spark.createDataFrame(levels, "variable string, level string, dim1 double, dim2 double").coalesce(1)
     .write.mode("overwrite").parquet(out_dir or work_dir(spark, base_dir, "categorical_axes")))
    return cat.place_on_axes(recoded, axes)


def cramers_v_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cramér's V between each pair of recoded categorical attributes."""
    return cat.cramers_v(_recoded(spark, base_dir))


def _prevalence_by_sex(current: DataFrame, catalog: DataFrame) -> DataFrame:
    sex = cat.catalog_recoder(catalog, "SEXO")
    return cat.prevalence(current.select(sex("SEXO").alias("SEXO"), *FLAGS), ["SEXO"], FLAGS)


def prevalence_by_sex(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rate of each flag among current cases by recoded sex."""
    return _prevalence_by_sex(_current(spark, base_dir), _catalog(spark, base_dir))


def prevalence_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rate of each flag among current cases by state of residence."""
    rows = _current(spark, base_dir).select(cat.trimmed_state(), *FLAGS)
    return cat.prevalence(rows, ["ENTIDAD_RES"], FLAGS)


def prevalence_by_age_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rate of each comorbidity among cleaned cases by ten-year age band."""
    clean = _clean(spark, base_dir, keep=tuple(COMORBIDITY_FLAGS))
    rows = clean.select((F.floor(F.col("EDAD") / 10) * 10).cast("int").alias("age_band"),
                        *COMORBIDITY_FLAGS)
    return cat.prevalence(rows, ["age_band"], COMORBIDITY_FLAGS)


# ---------------------------------------------------------------- saved numeric models

def _numeric_models(spark: SparkSession, base_dir: str):
    return kmeans.load_numeric_models(read_table(spark, base_dir, KMEANS_MODELS))


def _scored_numeric(spark: SparkSession, base_dir: str, keep=(CASE_ID,), with_z=False,
                    model_ids=None) -> DataFrame:
    models = _numeric_models(spark, base_dir)
    if model_ids is not None:
        models = [m for m in models if m.model_id in model_ids]
    clean = _clean(spark, base_dir)
    inputs = {DELAY: cleaning.null_outliers(F.col(DELAY), DELAY_RANGE)}
    return kmeans.score_numeric_models(clean, models, inputs, keep=keep, with_z=with_z)


def _scored_features(spark: SparkSession, base_dir: str, totals: dict, with_z: bool = False) -> DataFrame:
    """The distinct feature values of cleaned cases, scored with every saved numeric model. Cases with
    equal features share their clusters, so these are sought once for all of them. Each row has the
    number of its cases ``n`` and their ``totals``, aggregates by name."""
    models = _numeric_models(spark, base_dir)
    clean = _clean(spark, base_dir)
    inputs = {DELAY: cleaning.null_outliers(F.col(DELAY), DELAY_RANGE)}
    names = sorted({AGE}.union(*[m.features for m in models]))
    grouped = clean.groupBy(*[inputs.get(f, F.col(f)).alias(f"_{f}") for f in names]).agg(
        F.count(F.lit(1)).alias("n"), *[total.alias(name) for name, total in totals.items()])
    return kmeans.score_numeric_models(grouped, models, {f: F.col(f"_{f}") for f in names}, with_z=with_z,
                                       keep=("n", F.col(f"_{AGE}").alias(AGE), *totals))


def score_saved_kmeans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest centre of every saved numeric model for every cleaned case."""
    return _scored_numeric(spark, base_dir).select("model_id", CASE_ID, "cluster", "distance")


def silhouette_saved_kmeans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean silhouette (squared Euclidean) of every saved numeric model."""
    # The scored z vectors are written once: the two passes (cluster sums, then
    # per-case scores) read them, and scoring and scoring-the-silhouette stay
    # in separate, small generated stages.
    scored = materialize(_scored_numeric(spark, base_dir, keep=(), with_z=True).select("model_id", "cluster", "z"))
    dims = max(len(m.features) for m in _numeric_models(spark, base_dir))
    return kmeans.silhouette_by_group(scored, ["model_id"], dims).select(
        "model_id", F.col("n_clusters").cast("int").alias("n_clusters"), "silhouette")


def segment_stability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Agreement (adjusted Rand index) between the labels of every pair of saved
    numeric models over the same cleaned cases: 1 means the same partition,
    about 0 what chance would give."""
    clean = _clean(spark, base_dir)
    inputs = {DELAY: cleaning.null_outliers(F.col(DELAY), DELAY_RANGE)}
    cells = kmeans.label_pairs(clean, _numeric_models(spark, base_dir), inputs)
    return kmeans.adjusted_rand_index(cells)


def standardized_centroids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Member means of every feature in z units per saved-model cluster."""
    return profiles.standardized_centroids(_scored_features(spark, base_dir, {}, with_z=True), weight="n")


def numeric_cluster_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size and mean age, delays and scores per saved-model cluster, largest first."""
    return profiles.profile_of_totals(_scored_features(spark, base_dir, profiles.profile_totals()))


def fatality_by_cluster(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deaths, fatality and median age per saved numeric model cluster."""
    return profiles.fatality(_scored_features(spark, base_dir, {"deaths": F.count_if("died")}))


def export_numeric_predictions(spark: SparkSession, base_dir: str, model_id: int = 8001,
                               out_dir: str | None = None) -> DataFrame:
    """One prediction row per cleaned case for one saved model, written as
    comma-delimited files with a header; returns the files read back."""
    out_dir = out_dir or work_dir(spark, base_dir, f"numeric_predictions/model={model_id}")
    keep = (CASE_ID, AGE, DELAY, COMORBIDITY_SCORE, SEVERITY_SCORE)
    clean = cleaning.feature_rows(_clean(spark, base_dir))
    models = [m for m in _numeric_models(spark, base_dir) if m.model_id == model_id]
    scored = kmeans.score_numeric_models(clean, models, keep=keep).drop("model_id", "distance")
    return files.export_csv(scored, out_dir)


def segment_history(spark: SparkSession, base_dir: str, model_id: int = 8001) -> DataFrame:
    """Cases and deaths in each segment of a saved numeric model at every month's end, as known
    then, and how many cases had changed segment."""
    models = [m for m in _numeric_models(spark, base_dir) if m.model_id == model_id]
    return history.segment_history(read_feed(spark, base_dir), models[0])


def scatter_sample(spark: SparkSession, base_dir: str, model_id: int = 8001,
                   fraction: float = 0.2, seed: int = 7) -> DataFrame:
    """Repeatable 20% sample of projected cases with their cluster (plot data)."""
    rows = _prepared_rows(spark, base_dir)
    scaler = features.FeatureScaler.fit(rows)
    models = [m for m in _numeric_models(spark, base_dir) if m.model_id == model_id]
    z = scaler.transform(rows, keep=(CASE_ID, *FEATURES))
    pcs = features.pca_projection(z, ["z_" + f for f in FEATURES], keep=(CASE_ID, *FEATURES))
    scored = kmeans.score_numeric_models(pcs, models, keep=(CASE_ID, "pc1", "pc2"))
    return sampling.hashed_sample(scored.select(CASE_ID, "pc1", "pc2", "cluster"),
                                  CASE_ID, fraction, seed)


# ---------------------------------------------------------------- saved categorical models

def _categorical_models(spark: SparkSession, base_dir: str):
    return kmodes.load_categorical_models(read_table(spark, base_dir, KMODES_MODELS))


def _scored_categorical(spark: SparkSession, base_dir: str, keep=(CASE_ID,), extra=(),
                        model_ids=None) -> DataFrame:
    models = _categorical_models(spark, base_dir)
    if model_ids is not None:
        models = [m for m in models if m.model_id in model_ids]
    current = _current(spark, base_dir)
    recoded = cat.recode_categoricals(current, _catalog(spark, base_dir), keep=tuple(extra))
    return kmodes.score_categorical_models(recoded, models, keep=keep)


def score_saved_kmodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest mode of every saved categorical model for every current case."""
    return _scored_categorical(spark, base_dir).select("model_id", CASE_ID, "cluster", "distance")


def _scored_patterns(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """The distinct patterns of the recoded attributes with their number of current cases ``n``,
    and each saved categorical model's nearest mode for them. Cases with equal attributes share it,
    so it is sought once for all of them."""
    patterns = materialize(cat.count_patterns(_current(spark, base_dir), _catalog(spark, base_dir)))
    models = _categorical_models(spark, base_dir)
    return patterns, kmodes.score_categorical_models(patterns, models, keep=("n", *CATEGORICALS))


def silhouette_saved_kmodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silhouette of every saved categorical model and of each of its clusters, by mismatches."""
    return kmodes.silhouette(materialize(_scored_patterns(spark, base_dir)[1]))


def kmodes_cost_per_cluster(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster sizes, mismatch totals and model cost of every saved categorical model."""
    scored = _scored_categorical(spark, base_dir, keep=())
    n = count_rows(_current(spark, base_dir))
    return profiles.kmodes_cost_per_cluster(scored, _categorical_models(spark, base_dir), n,
                                            len(CATEGORICALS))


def cluster_modes_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recomputed modes of each saved categorical model's non-empty clusters."""
    return profiles.cluster_modes(_scored_patterns(spark, base_dir)[1], weight="n")


def _categorical_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    patterns, scored = _scored_patterns(spark, base_dir)
    return profiles.categorical_profile(scored, patterns, _categorical_models(spark, base_dir), weight="n")


def categorical_profile(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Share of each level per saved-model cluster and attribute (dense), also
    written as one delimited file per attribute."""
    prof = _categorical_profile(spark, base_dir)
    out_dir = out_dir or work_dir(spark, base_dir, "categorical_profile")
    return files.export_csv(prof.repartition("variable"), out_dir, partition_by=["variable"]).select(*prof.columns)


def top_levels_per_variable(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ten levels per attribute with the highest within-cluster share. The
    profile rows of these levels, which share charts show, are written as
    delimited files."""
    profile = materialize(_categorical_profile(spark, base_dir))
    top = profiles.top_levels(profile, 10)
    files.export_csv(profiles.keep_levels(profile, top), out_dir or work_dir(spark, base_dir, "top_level_shares"))
    return top


def stacked_level_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows behind share charts: each cluster's shares of an attribute's ten leading levels."""
    profile = materialize(_categorical_profile(spark, base_dir))
    return profiles.level_shares(profile, profiles.top_levels(profile, 10))


def prevalence_by_cluster(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rate of each comorbidity within each cluster of every saved categorical model."""
    # Cases with equal attributes share their clusters, so their flags are counted before these are sought.
    counts = cat.flag_counts(COMORBIDITY_FLAGS)
    patterns = cat.count_patterns(_current(spark, base_dir), _catalog(spark, base_dir), counts)
    scored = kmodes.score_categorical_models(patterns, _categorical_models(spark, base_dir), keep=tuple(counts))
    summed = scored.groupBy("model_id", "cluster").agg(*[F.sum(c).alias(c) for c in counts])
    return cat.rates(summed, ["model_id", "cluster"], COMORBIDITY_FLAGS)


def cluster_state_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each saved categorical model's clusters spread over states."""
    scored = _scored_categorical(spark, base_dir, keep=("ENTIDAD_RES",),
                                 extra=(cat.trimmed_state(),))
    return profiles.cluster_state_mix(scored)


def cluster_share_by_month(spark: SparkSession, base_dir: str, model_id: int = 7004) -> DataFrame:
    """Monthly mix of one saved categorical model's segments by onset month."""
    scored = _scored_categorical(spark, base_dir, keep=("_onset",),
                                 extra=(parse_onset(ONSET).alias("_onset"),),
                                 model_ids={model_id})
    return profiles.cluster_share_by_month(scored, "_onset")


# ---------------------------------------------------------------- reports

def weekly_onset_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Epidemic curve: cleaned cases, hospitalisations and deaths per onset week and state."""
    clean = _clean(spark, base_dir, keep=("ENTIDAD_RES", "TIPO_PACIENTE"), trim_state=True)
    return reports.weekly_onset_counts(clean)


def death_reporting_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long deaths take to appear in the feed, to judge how complete recent counts are."""
    return reports.death_reporting_delay(versions.keyed_rows(read_feed(spark, base_dir)))


def moving_case_summary(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Case counts and delay quantiles of the 28 days up to each publication date, from one small
    written summary per date."""
    out_dir = out_dir or work_dir(spark, base_dir, "daily_summaries")
    reports.daily_summaries(versions.keyed_rows(read_feed(spark, base_dir))).write.mode("overwrite").parquet(out_dir)
    return reports.moving_summary(spark.read.parquet(out_dir))


def matched_death_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which comorbidities go with death at equal age, sex and state: every deceased case against
    its most similar survivor."""
    sex = cat.recoded_columns(_catalog(spark, base_dir), "group_", {"SEXO": "SEXO"})
    cases = _current(spark, base_dir).select("*", *sex, strip_ws("ENTIDAD_RES").alias("group_state"),
                                             *[binary_flag(f).alias(f"_{f}") for f in COMORBIDITY_FLAGS])
    group = ["group_state", "group_SEXO"]
    clean = cleaning.clean_case_records(cases, keep=(*group, *[f"_{f}" for f in COMORBIDITY_FLAGS]))
    rows = clean.select(CASE_ID, "died", AGE, ONSET, *group, *[F.col(f"_{f}").alias(f) for f in COMORBIDITY_FLAGS])
    return matching.compare_flags(matching.match_survivors(materialize(rows), group, COMORBIDITY_FLAGS), COMORBIDITY_FLAGS)


def top_municipalities_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten municipalities with the most current cases in each state."""
    return reports.top_municipalities(_current(spark, base_dir), 10)


def approx_delay_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate onset-to-admission delay quantiles per state."""
    return reports.approx_delay_quantiles(_clean(spark, base_dir, keep=("ENTIDAD_RES",),
                                                 trim_state=True))


def approx_distinct_cases_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct cases per raw state of residence over the whole feed."""
    return reports.approx_distinct_cases(versions.with_case_key(read_feed(spark, base_dir)))


# ---------------------------------------------------------------- feed checks and landing

def validate_case_reports(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every feed row with its rule issues; rows with issues are written to a
    quarantine table and valid rows pass on unchanged."""
    out_dir = out_dir or work_dir(spark, base_dir, "validated_feed")
    checked = validation.validate_case_reports(read_feed(spark, base_dir), _catalog(spark, base_dir))
    routed = validation.route(checked, out_dir)
    return validation.issue_report(routed)


def land_case_reports(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The raw feed landed unchanged as Parquet partitioned by publication date
    (replacing any earlier landing), read back."""
    out_dir = out_dir or work_dir(spark, base_dir, "landed_case_reports")
    feed = read_feed(spark, base_dir)
    return files.land_parquet(feed, out_dir, partition_by=["FECHA_ACTUALIZACION"])


# ---------------------------------------------------------------- uploaded files

def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, CASE_FILE_LINES)


def detect_file_layout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delimiter and header names of every uploaded case file."""
    return delimited.detect_file_layout(_lines(spark, base_dir))


def conform_file_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which wanted case columns each uploaded file has, and where."""
    return delimited.conform_file_columns(delimited.detect_file_layout(_lines(spark, base_dir)))


def quarantine_malformed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data lines that cannot be parsed against their file's header."""
    lines = _lines(spark, base_dir)
    return delimited.malformed_lines(
        delimited.parsed_lines(lines, delimited.detect_file_layout(lines)))


def ingest_case_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """All uploaded case files parsed into one landing table bound by header
    name; writes the landing, the column report, the quarantine and the list
    of skipped files."""
    out_dir = out_dir or work_dir(spark, base_dir, "ingested_case_files")
    return delimited.write_ingest(delimited.ingest(_lines(spark, base_dir)), out_dir)


def rejoin_split_records(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """All records of the uploaded files, those with line breaks in quoted notes put together
    again; lines that belong to no record are written to a quarantine table."""
    parts = split_records.rejoin(_lines(spark, base_dir))
    files.land_parquet(parts["malformed"], out_dir or work_dir(spark, base_dir, "split_record_quarantine"), best_effort=False)
    return parts["records"]


def label_case_files(spark: SparkSession, base_dir: str, model_id: int = 8001, out_dir: str | None = None) -> DataFrame:
    """Every record of the uploaded files cleaned and labelled with a saved numeric model.

    The rows are exported as delimited files with a header and read back; malformed lines
    are written to a quarantine table. Repeated ids and lines are all kept."""
    out_dir = out_dir or work_dir(spark, base_dir, f"case_file_labels/model={model_id}")
    parts = delimited.ingest(_lines(spark, base_dir))
    files.land_parquet(parts["malformed"], f"{out_dir}/quarantine", best_effort=False)
    rows = parts["rows"].withColumn(CASE_ID, F.col("ID_REGISTRO"))
    clean = cleaning.feature_rows(cleaning.clean_case_records(rows, keep=("file_name", "line_no")))
    models = [m for m in _numeric_models(spark, base_dir) if m.model_id == model_id]
    scored = kmeans.score_numeric_models(clean, models, keep=("file_name", "line_no", *FEATURES))
    return files.export_csv(scored.drop("model_id", "distance"), f"{out_dir}/predictions")


def infer_file_column_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inferred type of every column of every uploaded case file."""
    return delimited.infer_column_types(_lines(spark, base_dir))


# ---------------------------------------------------------------- fitting

def _z_with(spark: SparkSession, base_dir: str, keep=()) -> tuple:
    rows = _prepared_rows(spark, base_dir, keep)
    scaler = features.FeatureScaler.fit(rows)
    return scaler.transform(rows, keep=(CASE_ID, *keep)), ["z_" + f for f in FEATURES]


def fit_kmeans_k(spark: SparkSession, base_dir: str, k: int = 2) -> DataFrame:
    """k-means with a fixed k on every standardised cleaned case (A1)."""
    z, z_cols = _z_with(spark, base_dir)
    fitted = kmeans.fit_kmeans(z, z_cols, k, seed=42, max_iter=100)
    labels = kmeans.label_with_centers(z, z_cols, [list(c) for c in fitted.clusterCenters()])
    return labels.select(CASE_ID, "cluster")


def kmeans_silhouette_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silhouette of k-means for k = 2..10 on an 8% hash sample, and the chosen k."""
    z, z_cols = _z_with(spark, base_dir)
    sample = sampling.hashed_sample(z, CASE_ID, 0.08, 777)
    curve, *_ = selection.sweep(sample, z_cols, range(2, 11), seed=123, max_iter=60)
    chosen = selection.best_k(curve)
    return (spark.createDataFrame(curve, "k int, silhouette double")
            .withColumn("chosen", F.col("k") == F.lit(chosen)))


def _segment_numeric(spark: SparkSession, base_dir: str, cohort: str):
    clean = _clean(spark, base_dir).withColumn(REPORTED_DELAY, F.col(DELAY))
    rows = materialize(cleaning.feature_rows(clean))
    if cohort == COHORT_DEATHS:
        rows = rows.where(F.col("died"))
    out = work_dir(spark, base_dir, "numeric_segmentation")
    return numeric_plan.segment_numeric(rows, out_dir=out, cohort=cohort,
                                        model_id=1 if cohort == COHORT_ALL else 2)


def segment_numeric_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """End-to-end numeric segmentation of all cleaned cases (k by silhouette)."""
    return _segment_numeric(spark, base_dir, COHORT_ALL).labels


def segment_numeric_deaths(spark: SparkSession, base_dir: str) -> DataFrame:
    """End-to-end numeric segmentation of the deceased cohort, every statistic
    fitted on that cohort and every row used."""
    return _segment_numeric(spark, base_dir, COHORT_DEATHS).labels


def refit_saved_kmeans(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refit every saved numeric model from its own centres, so that segments follow the data
    and keep their ids. The refitted models are written in the saved-model layout."""
    models = _numeric_models(spark, base_dir)
    fitted = numeric_plan.refit_models(_feature_rows(spark, base_dir), models)
    saved = read_table(spark, base_dir, KMEANS_MODELS).drop("center").join(fitted.select("model_id", "cluster", "center"), ["model_id", "cluster"])
    saved.select(*read_table(spark, base_dir, KMEANS_MODELS).columns).coalesce(1).write.mode("overwrite").parquet(
        out_dir or work_dir(spark, base_dir, KMEANS_MODELS))
    return fitted


def segment_mixed(spark: SparkSession, base_dir: str, k: int = 6, gamma: float = 0.5, out_dir: str | None = None) -> DataFrame:
    """End-to-end segmentation of cleaned cases on numeric and categorical features together."""
    cases = _current(spark, base_dir).select("*", *cat.recoded_columns(_catalog(spark, base_dir), "_"))
    clean = cleaning.clean_case_records(cases, keep=tuple(f"_{a}" for a in CATEGORICALS))
    rows = cleaning.feature_rows(clean).select(CASE_ID, *FEATURES, *[F.col(f"_{a}").alias(a) for a in CATEGORICALS])
    return mixed.segment_mixed(rows, FEATURES, CATEGORICALS, k, gamma, out_dir or work_dir(spark, base_dir, "mixed_segmentation"))


def kmeans_by_state(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """k-means (k = 3, fewer for small states) within each state of residence,
    on z-scores scaled over all cases; all states fitted together."""
    z, z_cols = _z_with(spark, base_dir, keep=("ENTIDAD_RES",))
    model = kmeans.GroupedKMeans(k, z_cols, ["ENTIDAD_RES"], key=CASE_ID, max_iter=100).fit(z)
    return model.transform(z).select(CASE_ID, "ENTIDAD_RES", "cluster")


def fit_kmodes_k(spark: SparkSession, base_dir: str, k: int = 6) -> DataFrame:
    """k-modes with a fixed k on every current case's four recoded attributes."""
    # Written once: the fit compresses it to patterns, the labelling reads it again.
    recoded = materialize(_recoded(spark, base_dir))
    model = kmodes.KModes(CATEGORICALS, k=k, max_iter=100, fewer_ok=True).fit(recoded)
    return model.transform(recoded).select(CASE_ID, "cluster", "distance",
                                           *[f"mode_{a}" for a in CATEGORICALS])


def kmodes_cost_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """k-modes cost curve for k = 2..12 on all current cases, with the
    minimum-cost and elbow choices marked."""
    curve = categorical_plan.cost_curve(_recoded(spark, base_dir), range(2, 13), 50)
    best = selection.best_k([(k, c) for k, c, _ in curve], maximize=False)
    elbow = selection.elbow_k([(k, c) for k, c, _ in curve])
    return (spark.createDataFrame(curve, "k int, cost double, avg_dissim_per_feature double")
            .withColumn("min_cost_choice", F.col("k") == F.lit(best))
            .withColumn("elbow_choice", F.col("k") == F.lit(elbow)))


def segment_categorical(spark: SparkSession, base_dir: str) -> DataFrame:
    """End-to-end categorical segmentation: sweep, lowest-cost k, final fit,
    labels, profiles and the saved model."""
    out = work_dir(spark, base_dir, "categorical_segmentation")
    recoded = materialize(_recoded(spark, base_dir))
    return categorical_plan.segment_categorical(recoded, out_dir=out, model_id=1).labels


def kmodes_by_state(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """k-modes (k = 4, fewer for states with fewer patterns) within each state."""
    current = _current(spark, base_dir).withColumn("ENTIDAD_RES", strip_ws("ENTIDAD_RES"))
    recoded = materialize(cat.recode_categoricals(current, _catalog(spark, base_dir),
                                                  keep=("ENTIDAD_RES",)))
    model = kmodes.KModes(CATEGORICALS, k=k, max_iter=100, group_cols=["ENTIDAD_RES"],
                          fewer_ok=True).fit(recoded)
    return model.transform(recoded).select("ENTIDAD_RES", CASE_ID, "cluster", "distance",
                                           *[f"mode_{a}" for a in CATEGORICALS])


# ---------------------------------------------------------------- incremental and streaming

def _inbox(base_dir: str) -> str:
    """The delivered feed table. As a pattern, the path may name a single file too."""
    return table_path(base_dir, f"{{{CASE_REPORTS}}}")


def incremental_merge_by_file(spark: SparkSession, base_dir: str, files_per_run: int = 1000,
                              out_dir: str | None = None) -> DataFrame:
    """Daily merge of newly delivered feed files into the current-case table:
    each run merges files not yet merged and records them; runs repeat until
    every file is merged. Resumable: a failed run leaves the table unchanged."""
    out_dir = out_dir or work_dir(spark, base_dir, "incremental_current_cases")
    return _merged_cases(spark, base_dir, out_dir, files_per_run)


def refresh_case_segments(spark: SparkSession, base_dir: str, numeric_model: int = 8001, categorical_model: int = 7004,
                          out_dir: str | None = None) -> DataFrame:
    """Daily run: quarantine invalid feed rows, merge the valid ones and label the cases that
    changed with one saved numeric and one saved categorical model."""
    numeric = [m for m in _numeric_models(spark, base_dir) if m.model_id == numeric_model]
    categorical = [m for m in _categorical_models(spark, base_dir) if m.model_id == categorical_model]
    return refresh.refresh(read_feed(spark, base_dir), _catalog(spark, base_dir), numeric[0], categorical[0],
                           out_dir or work_dir(spark, base_dir, "case_segments"))


def stream_current_cases(spark: SparkSession, base_dir: str, max_files: int = 200,
                         out_dir: str | None = None) -> DataFrame:
    """The current-case table maintained from the feed read as a stream."""
    out_dir = out_dir or state_dir(spark, base_dir, CASE_REPORTS, "stream_current_cases")
    store = stream_feed.stream_current_cases(spark, _inbox(base_dir), out_dir, max_files)
    return merge.current_table(store)


def stream_prevalence_by_sex(spark: SparkSession, base_dir: str, max_files: int = 200,
                             out_dir: str | None = None) -> DataFrame:
    """Prevalence by sex over the latest version of every case, kept up to date
    with the stream."""
    out_dir = out_dir or state_dir(spark, base_dir, CASE_REPORTS, "stream_prevalence_by_sex")
    store = stream_feed.stream_current_cases(spark, _inbox(base_dir), out_dir, max_files)
    return _prevalence_by_sex(merge.current_table(store), _catalog(spark, base_dir))


def stream_daily_counts(spark: SparkSession, base_dir: str, max_files: int = 200,
                        out_dir: str | None = None) -> DataFrame:
    """Per-publication-date row and case counts kept up to date from the stream."""
    out_dir = out_dir or state_dir(spark, base_dir, CASE_REPORTS, "stream_daily_counts")
    return stream_feed.stream_daily_counts(spark, _inbox(base_dir), out_dir, max_files)


def stream_late_rows(spark: SparkSession, base_dir: str, max_files: int = 200,
                     out_dir: str | None = None) -> DataFrame:
    """Rows flagged as they arrive when a newer version of the case came earlier."""
    out_dir = out_dir or state_dir(spark, base_dir, CASE_REPORTS, "stream_late_rows")
    return stream_feed.stream_late_rows(spark, _inbox(base_dir), out_dir, max_files)


def stream_quarantine_invalid(spark: SparkSession, base_dir: str, max_files: int = 200,
                              out_dir: str | None = None) -> DataFrame:
    """Arriving rows that break the feed rules, routed to a quarantine table."""
    out_dir = out_dir or state_dir(spark, base_dir, CASE_REPORTS, "stream_quarantine")
    return stream_feed.stream_quarantine(spark, _inbox(base_dir),
                                         _catalog(spark, base_dir), out_dir, max_files)


def stream_score_kmodes(spark: SparkSession, base_dir: str, model_id: int = 7004,
                        max_files: int = 200, out_dir: str | None = None) -> DataFrame:
    """Each arriving case report labelled with one saved categorical model."""
    out_dir = out_dir or state_dir(spark, base_dir, CASE_REPORTS, f"stream_kmodes_labels/model={model_id}")
    model = [m for m in _categorical_models(spark, base_dir) if m.model_id == model_id][0]
    return stream_feed.stream_score_kmodes(spark, _inbox(base_dir),
                                           _catalog(spark, base_dir), model, out_dir, max_files)
