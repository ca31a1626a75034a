"""Constants shared by the jobs. All of them can be overridden per call."""

# Last history instant (UTC). It is 23:30 on 2021-12-31 in Paris; later
# instants are the forecast horizon.
CUTOFF_UTC = "2021-12-31 22:30:00"

# School-holiday rows before this day are ignored.
HOLIDAY_START = "2017-02-13"

# Numeric weather columns carried through the feature tables, in output order.
MEASURES = ["altitude", "pmer", "tend", "ff", "t", "td", "u", "vv", "n", "pres", "rr1"]

# Measures stored as doubles in the raw readings (altitude is an integer).
DOUBLE_MEASURES = [m for m in MEASURES if m != "altitude"]

# Numeric columns of the readings that describe the station or the time, not the weather.
NOT_WEATHER = {"altitude", "latitude", "longitude", "mois_de_l_annee"}

# Columns kept when readings are ingested, in output order.
READING_COLUMNS = (
    ["date", "numer_sta", "code_dep", "nom_reg", "altitude", "mois_de_l_annee"]
    + DOUBLE_MEASURES
    + ["received_at"]
)

# An area whose name contains this word is a metropolitan area, else a region.
METRO_MARKER = "Métropole"

# A measure is pruned for a region when strictly more than this share of the
# region's readings lack it.
MAX_NULL_SHARE = 0.15

# Length of one timeline slot.
SLOT_MINUTES = 30

# Metro series are filled for at most this many slots after a known value.
METRO_FILL_LIMIT = 10

# Seed of the random holdout split and of model initialisation.
SEED = 42

# Share of complete history rows held out from training.
HOLDOUT_FRACTION = 0.2

# Below this temperature (15 degrees Celsius, in kelvin) buildings are heated.
HEATING_LIMIT = 288.15
