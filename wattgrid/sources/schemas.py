"""Declared schemas of the input tables. Nothing is inferred on read."""

from pyspark.sql import types as T

S, I, L, D, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()
TS = T.TimestampType()


def _struct(*fields):
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


STATION_READINGS = _struct(
    ("date", TS), ("numer_sta", S), ("nom", S), ("code_dep", S), ("nom_reg", S),
    ("code_reg", S), ("altitude", I), ("latitude", D), ("longitude", D),
    ("mois_de_l_annee", I), ("pmer", D), ("tend", D), ("dd", D), ("ff", D), ("t", D),
    ("td", D), ("u", D), ("vv", D), ("n", D), ("pres", D), ("rr1", D), ("rr3", D),
    ("rr24", D), ("raf10", D), ("phenspe1", S), ("received_at", TS),
)

LOAD_HISTORY = _struct(("date", S), ("area", S), ("load", D))

DEPARTMENTS = _struct(
    ("CODREG", S), ("REG", S), ("CODDEP", S), ("DEP", S), ("NBARR", I), ("NBCAN", I),
    ("NBCOM", I), ("PMUN", L), ("PTOT", L),
)

REGIONS = _struct(
    ("CODREG", S), ("REG", S), ("NBARR", I), ("NBCAN", I), ("NBCOM", I), ("PMUN", L), ("PTOT", L),
)

SCHOOL_HOLIDAYS = _struct(
    ("date", T.DateType()), ("vacances_zone_a", B), ("vacances_zone_b", B),
    ("vacances_zone_c", B), ("nom_vacances", S),
)

METRO_STATIONS = _struct(("metro", S), ("region", S), ("station", S))

FORECAST_SLOTS = _struct(("date", S))

FORECAST_TEMPLATE = _struct(("date", S), ("pred_France", D))

_DOUBLES = T.ArrayType(D)

# Trained networks, one row per entity; a layer's weights are those of its first unit, then of the second, ...
STORED_MODELS = _struct(
    ("entity", S), ("features", T.ArrayType(S)), ("feature_means", _DOUBLES), ("feature_scales", _DOUBLES),
    ("target_mean", D), ("target_scale", D),
    ("layers", T.ArrayType(_struct(
        ("n_in", I), ("n_out", I), ("weights", _DOUBLES), ("biases", _DOUBLES), ("norm_means", _DOUBLES),
        ("norm_variances", _DOUBLES), ("norm_gains", _DOUBLES), ("norm_shifts", _DOUBLES),
    ))),
)

TABLES = {
    "station_readings": STATION_READINGS,
    "load_history": LOAD_HISTORY,
    "load_archive": LOAD_HISTORY,
    "departments": DEPARTMENTS,
    "regions": REGIONS,
    "school_holidays": SCHOOL_HOLIDAYS,
    "metro_stations": METRO_STATIONS,
    "forecast_slots": FORECAST_SLOTS,
    "forecast_template": FORECAST_TEMPLATE,
    "stored_models": STORED_MODELS,
}
