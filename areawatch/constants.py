"""Default term lists, column lists and numeric constants of the workload."""

# Description keywords that mark an incident as gun-related (substring match on
# the upper-cased description).
GUN_KEYWORDS = ("HANDGUN", "FIREARM", "RIFLE", "REVOLVER", "GUN", "SHOT", "SHOTS", "WEAPON")

# Offence types that mark an incident as gun-related (substring match on the
# upper-cased primary type).
GUN_TYPES = ("WEAPONS VIOLATION", "HOMICIDE", "BATTERY", "ASSAULT", "ROBBERY")

# Description keywords that mark a battery as an injury.
INJURY_TERMS = ("AGGRAVATED", "SHOOT", "SHOT", "HANDGUN", "FIREARM")

# The thirteen columns of a raw feed record, in feed order.
FEED_COLUMNS = (
    "id", "date", "primary_type", "description", "location_description",
    "arrest", "domestic", "beat", "district", "ward", "community_area",
    "latitude", "longitude",
)

# Per-area socioeconomic indicators, in the order the panel carries them.
INDICATORS = (
    "percent_households_below_poverty",
    "percent_aged_16_unemployed",
    "percent_aged_25_without_high_school_diploma",
    "percent_aged_under_18_or_over_64",
    "percent_of_housing_crowded",
    "per_capita_income",
    "hardship_index",
)

# Property names that may carry the area number in a boundary feature, in
# order of preference.
BOUNDARY_KEYS = ("area_numbe", "area_num", "community", "area_number")

# Guards divisions by a deviation or a count.
EPS = 1e-9

# Seed of the hashed train/test splits and of the forest.
SEED = 42

# Event-time text formats of the feed (Spark datetime patterns).
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"
US_FORMAT = "MM/dd/yyyy hh:mm:ss a"
