"""SQL fragments shared by multiple queries."""

from collections.abc import Iterable

from meterworks.schema import FEATURES, MEASURES, MODEL_COLUMNS, POWER

MEASURE_LIST = ", ".join(MEASURES)
MODEL_COLUMN_LIST = ", ".join(MODEL_COLUMNS)
WHITESPACE_PATTERN = r"[ \t\n\x0b\f\r]"


def all_finite(columns: Iterable[str]) -> str:
    """Build a predicate that is true if all columns are finite. It never evaluates to null."""
    return (
        "coalesce(" + " AND ".join(f"isfinite({name})" for name in columns) + ", false)"
    )


def number(expr: str, padding: str = WHITESPACE_PATTERN) -> str:
    """Build an expression that parses a decimal string as a finite double, or null if invalid."""
    pattern = (
        rf"{padding}*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?){padding}*"
    )
    value = f"try_cast(regexp_extract({expr}, '^{pattern}$', 1) AS DOUBLE)"
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def mean(expr: str, over: str = "") -> str:
    """Build a mean expression that avoids rounding error when all values are equal."""
    min_expr = f"min({expr}) {over}"
    return f"CASE WHEN {min_expr} = max({expr}) {over} THEN {min_expr} ELSE avg({expr}) {over} END"


def threshold(expr: str, over: str = "") -> str:
    """Build an expression for the mean plus three sample standard deviations."""
    return f"{mean(expr, over)} + 3 * stddev_samp({expr}) {over}"


def corrected(measures: Iterable[str] = (POWER,)) -> str:
    """Build a CTE of the last loaded reading with finite measures per meter and timestamp."""
    return f"""corrected AS (
    SELECT * FROM model_ready WHERE ts IS NOT NULL AND {all_finite(measures)}
    QUALIFY row_number() OVER (PARTITION BY meter_id, ts ORDER BY reading_id DESC) = 1)"""


def runs_cte(measure: str, condition: str) -> str:
    """Build the ``numbered`` CTE: corrected readings matching the condition, with a ``run`` ID."""
    return f"""{corrected([measure])},
linked AS (
    SELECT *, lag({condition}) OVER walk AND ts <= lag(ts) OVER walk + INTERVAL 15 MINUTE AS goes_on
    FROM corrected WINDOW walk AS (PARTITION BY meter_id ORDER BY ts)),
numbered AS (
    SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY meter_id ORDER BY ts) AS run
    FROM linked WHERE {condition})"""


def file_lines_cte(table: str) -> str:
    """Build a CTE that splits each file into an array of non-blank ``lines``."""
    return rf"""files AS (
    SELECT *, [line FOR line IN regexp_split_to_array(
        regexp_replace(body, '^\x{{FEFF}}', ''), '\r\n|\r|\n') IF trim(line, ' ') <> ''] AS lines
    FROM {table})"""


VALID_DATE = """coalesce(regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
    AND year(try_strptime(date_text, '%d/%m/%Y')) > 0, false)"""
VALID_TIME = """coalesce(
    regexp_full_match(time_text, '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'), false)"""

HOUR = "hour(ts)::INT"
WEEKDAY = "(dayofweek(ts) + 1)::INT"
MONTH = "month(ts)::INT"
WEEKEND = "(dayofweek(ts) IN (0, 6))::INT"


def cleaning_cte(raw_table: str, id_columns: str = "meter_id") -> str:
    """Build the CTEs ``parsed`` (invalid fields set to null) and ``clean`` (valid rows only)."""
    return f"""parsed AS (
    SELECT {id_columns},
        CASE WHEN {VALID_DATE} AND {VALID_TIME}
            THEN try_strptime(date_text || ' ' || time_text, '%d/%m/%Y %H:%M:%S') END AS ts,
        {", ".join(f"{number(name)} AS {name}" for name in MEASURES)}
    FROM {raw_table}),
clean AS (
    SELECT *, {HOUR} AS hour_of_day, day(ts)::INT AS day_of_month, {MONTH} AS month_of_year,
        {WEEKDAY} AS day_of_week, {WEEKEND} AS is_weekend
    FROM parsed WHERE ts IS NOT NULL AND {all_finite(MEASURES)})"""


CLEAN_CTE = cleaning_cte("raw_readings")
HAS_POWER = all_finite([POWER])
POWER_OR_NULL = f"CASE WHEN {HAS_POWER} THEN {POWER} END"
THRESHOLD = f"(SELECT {threshold(POWER)} FROM model_ready WHERE {HAS_POWER})"
BATCH_NO = "(row_number() OVER (ORDER BY ts NULLS FIRST, reading_id) - 1) // 5000 + 1"

DEDUPLICATED_FEED = "(SELECT DISTINCT ON (reading_id) * FROM live_readings)"
USABLE_VERSIONS = f"""(SELECT * FROM scoring_versions
    WHERE {all_finite(["threshold", "intercept", *(f"w_{name}" for name in FEATURES)])})"""
CURRENT_VERSION = f"(SELECT * FROM {USABLE_VERSIONS} ORDER BY version_id DESC LIMIT 1)"


def scoring(readings: str, versions: str = CURRENT_VERSION) -> str:
    """Build the ``scored`` CTE: a prediction and both anomaly flags per reading and version."""
    prediction = " + ".join(["intercept", *(f"w_{name} * {name}" for name in FEATURES)])
    return f"""scored AS (
    SELECT *, CASE WHEN {all_finite(FEATURES)} THEN {prediction} END AS prediction,
        abs({POWER_OR_NULL} - prediction) AS abs_error,
        coalesce({POWER_OR_NULL} > threshold, false)::INT AS anom_thr,
        coalesce(abs_error > 1.5, false)::INT AS anom_err,
        prediction IS NOT NULL AND anom_thr + anom_err > 0 AS is_alert
    FROM {readings}, {versions})"""


DISPLAY_COLUMNS = f"""round({POWER_OR_NULL}, 3) AS "real", round(prediction, 3) AS pred,
    round(abs_error, 3) AS "error", anom_thr, anom_err,
    CASE WHEN is_alert THEN printf('ALERT: anomaly detected (real=%.3f)', round({POWER}, 3) + 0.0)
        ELSE 'OK' END AS status"""
