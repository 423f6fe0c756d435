"""Column names and schemas for meter readings."""

POWER = "global_active_power"
VOLTAGE = "voltage"
CIRCUITS = ("sub_metering_1", "sub_metering_2", "sub_metering_3")

# Meter measurements. Units in order: kW, kvar, V, A and Wh per minute for the three circuits.
MEASURES = (POWER, "global_reactive_power", VOLTAGE, "global_intensity", *CIRCUITS)

# The four supply-level measures, in correlation matrix order.
SUPPLY_MEASURES = (POWER, VOLTAGE, "global_reactive_power", "global_intensity")

CALENDAR_COLUMNS = ("hour_of_day", "day_of_week", "month_of_year", "is_weekend")

# Model inputs in the order of a saved model's weights. Power is the label.
FEATURES = (*MEASURES[1:], *CALENDAR_COLUMNS)
MODEL_COLUMNS = (POWER, *FEATURES)

# The unparsed fields of a raw input line.
RAW_COLUMNS = ("date_text", "time_text", *MEASURES)

# Single-household exports do not include a meter ID.
DEFAULT_METER_ID = 0

MEASURE_FIELDS = ", ".join(f"{name} double" for name in MEASURES)
MODEL_FIELDS = ", ".join(
    [MEASURE_FIELDS, *(f"{name} int" for name in CALENDAR_COLUMNS)]
)

FEED_SCHEMA = (
    "reading_id bigint, meter_id bigint, arrived_at timestamp_ntz, ts timestamp_ntz, "
    + MODEL_FIELDS
)
