"""Named lists of vessel features. `wakeline.operators.features` defines how each one is computed."""

from wakeline.functions.readings import READING_COLUMNS
from wakeline.functions.statistics import MOMENTS
from wakeline.operators.steps import CHANGES, RATES


def _stat_feature_names(
    columns: str | tuple[str, ...], statistics: str
) -> tuple[str, ...]:
    columns = columns.split() if isinstance(columns, str) else columns
    return tuple(
        f"{column}_{statistic}"
        for column in columns
        for statistic in statistics.split()
    )


FIRST_FIX = ("lat", "lon", "v", "d", "time", "type")
ALL_MOMENTS = _stat_feature_names(READING_COLUMNS, " ".join(MOMENTS))
ALL_QUARTILES = _stat_feature_names(READING_COLUMNS, "25 50 75")
COMOVEMENT = ("lon_lat_cov", "lon_lat_corr")
PROJECTED_COMOVEMENT = ("xy_cov", "xy_corr")
BOUNDING_BOX = (
    "lat_max_lat_min",
    "lon_max_lat_min",
    "lon_max_lon_min",
    "lat_max_lon_min",
    "lat_lon_slope",
    "lat_lon_area",
)
PROJECTED_BOUNDING_BOX = (
    "x_max_x_min",
    "y_max_y_min",
    "y_max_x_min",
    "x_max_y_min",
    "slope",
    "area",
)
TIME_PROFILE = ("mode_hour", "day_nunique", "dif_time", "dif_second")
STEP_STATS = (
    *_stat_feature_names("diff_dis", "mean max"),
    *_stat_feature_names("diff_lon_per_lat", "mean max min"),
    *_stat_feature_names(RATES, "mean min"),
)
STEP_SHARES = (
    *_stat_feature_names(CHANGES, "zero_mean"),
    *_stat_feature_names(CHANGES, "pos_mean"),
)
PROJECTED_STEP_LENGTHS = _stat_feature_names("dis", "mean max min")
PROJECTED_STEP_RATES = _stat_feature_names("x_sec y_sec", "mean max min")
PROJECTED_STEP_SHARES = (
    *_stat_feature_names("x y", "pos_mean"),
    *_stat_feature_names("x y v d lon lat", "zero_mean"),
)

# The full feature table in degrees.
GEOGRAPHIC_TABLE = (
    *FIRST_FIX,
    *_stat_feature_names("lat", "max min mean std skew sum count"),
    *_stat_feature_names("lon v d", "max min mean std skew sum"),
    *_stat_feature_names("lon lat", "25 50 75"),
    *("v_50", "v_75", "d_75"),
    *COMOVEMENT,
    *BOUNDING_BOX,
    *TIME_PROFILE,
    *STEP_STATS,
    *STEP_SHARES,
)

# The full feature table with positions projected to metres.
PROJECTED_TABLE = (
    *FIRST_FIX,
    *("x", "y"),
    *_stat_feature_names("x", "max min mean std skew count"),
    *_stat_feature_names("y", "max min mean skew"),
    *_stat_feature_names("v", "mean std skew"),
    *_stat_feature_names("d", "mean std sum"),
    *_stat_feature_names("lat", "max min mean std skew sum"),
    *_stat_feature_names("lon", "max min mean skew"),
    *_stat_feature_names("x y v", "25 50 75"),
    *("d_50", "d_75"),
    *PROJECTED_COMOVEMENT,
    *COMOVEMENT,
    *PROJECTED_BOUNDING_BOX,
    *BOUNDING_BOX,
    *TIME_PROFILE,
    *PROJECTED_STEP_LENGTHS,
    *PROJECTED_STEP_SHARES,
)

# The 36 inputs of the main model, in the order of the full table.
GEOGRAPHIC = (
    *("lat", "lon"),
    *_stat_feature_names("lat", "max min skew sum"),
    *_stat_feature_names("lon", "max min std skew"),
    *("v_std", "v_skew", "d_std"),
    *_stat_feature_names("lon lat", "25 50 75"),
    *("v_50", "v_75"),
    *("lat_max_lat_min", "lon_max_lat_min", "lat_max_lon_min", "lat_lon_slope"),
    "dif_second",
    *("diff_dis_mean", "diff_lon_per_lat_mean"),
    *(
        "diff_lat_time_seconds_min",
        "diff_v_time_seconds_mean",
        "diff_d_time_seconds_mean",
    ),
    *_stat_feature_names(CHANGES, "zero_mean"),
    "diff_lat_pos_mean",
)

# The 73 inputs of the projected model.
PROJECTED = tuple(
    name for name in PROJECTED_TABLE if name not in ("time", "type", "dif_time")
)

MODEL_INPUTS = {"geographic": GEOGRAPHIC, "projected": PROJECTED}
