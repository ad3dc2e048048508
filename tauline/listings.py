"""Export format, typed schema and price model for the used-car listings."""

from __future__ import annotations

from functools import partial

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tauline.functions import text
from tauline.operators.cleaning import ExportFormat
from tauline.operators.prepare import Formula

# Raw export fields, in file order and spelled as in the header.
RAW_HEADER = """
    vin back_legroom bed bed_height bed_length body_type cabin city city_fuel_economy combine_fuel_economy
    daysonmarket dealer_zip description engine_cylinders engine_displacement engine_type exterior_color fleet
    frame_damaged franchise_dealer franchise_make front_legroom fuel_tank_volume fuel_type has_accidents height
    highway_fuel_economy horsepower interior_color isCab is_certified is_cpo is_new is_oemcpo latitude length
    listed_date listing_color listing_id longitude main_picture_url major_options make_name maximum_seating
    mileage model_name owner_count power price salvage savings_amount seller_rating sp_id sp_name theft_title
    torque transmission transmission_display trimId trim_name vehicle_damage_category wheel_system
    wheel_system_display wheelbase width year
""".split()

# Raw fields dropped during cleaning.
DROPPED_FIELDS = """
    bed bed_height bed_length cabin combine_fuel_economy description fleet frame_damaged franchise_make
    is_certified is_cpo is_new is_oemcpo main_picture_url salvage theft_title vehicle_damage_category
    wheel_system_display
""".split()

# Numeric and categorical features of the price model.
NUMERIC_FEATURES = """
    back_legroom city_fuel_economy daysonmarket engine_displacement front_legroom fuel_tank_volume height
    highway_fuel_economy horsepower length mileage seller_rating wheelbase width year
""".split()
CATEGORICAL_FEATURES = """
    body_type engine_cylinders exterior_color franchise_dealer fuel_type has_accidents interior_color iscab
    make_name maximum_seating owner_count transmission_display wheel_system
""".split()

# Cleaned columns typed as doubles. All others are strings.
DOUBLE_COLUMNS = NUMERIC_FEATURES + """
    dealer_zip latitude listed_date longitude maximum_seating owner_count power price savings_amount torque
""".split()

# Columns grouped by cleaning rule.
UNIT_FIELDS = "back_legroom front_legroom fuel_tank_volume height length maximum_seating wheelbase width".split()
ENGINE_FIELDS = ["engine_cylinders", "engine_type"]
COLOUR_FIELDS = ["exterior_color", "interior_color", "listing_color"]
CODE_FIELDS = ["body_type", "has_accidents", "iscab", "transmission", "wheel_system"]

# Four-wheel drive is reported as all-wheel drive.
merge_drive_types = partial(text.recode_values, old="4WD", new="AWD")

EXPORT_FORMAT = ExportFormat(
    header=RAW_HEADER,
    dropped=DROPPED_FIELDS,
    rules={
        **dict.fromkeys(UNIT_FIELDS, [text.strip_units]),
        **dict.fromkeys(ENGINE_FIELDS, [text.first_word]),
        **dict.fromkeys(COLOUR_FIELDS, [text.leading_token]),
        **dict.fromkeys(CODE_FIELDS, [text.remove_spaces, text.fill_unknown]),
        "wheel_system": [text.remove_spaces, text.fill_unknown, merge_drive_types],
        "owner_count": [text.fill_unknown],
        "listed_date": [text.month_of_date],
    },
    # Patterns for the quoted option lists and engine ratings removed during cleaning.
    erased={
        "major_options": r'''"\['.*\]"''',
        "power": r'"\d+ hp @.*RPM"',
        "torque": r'"\d+ lb-ft @.*RPM"',
    },
)

# Matches double-quoted text, including the quotes, which cleaning removes from descriptions.
QUOTED_TEXT_PATTERN = '"[^"]*"'

STRING_COLUMNS = [
    column for column in EXPORT_FORMAT.columns if column not in DOUBLE_COLUMNS
]
SCHEMA = StructType(
    [
        StructField(c, DoubleType() if c in DOUBLE_COLUMNS else StringType())
        for c in EXPORT_FORMAT.columns
    ]
)
FEED_SCHEMA = StructType(
    [
        StructField("feed_id", LongType()),
        StructField("scraped_at", TimestampNTZType()),
        StructField("received_at", TimestampNTZType()),
        *SCHEMA,
    ]
)

# Fraction of rows that each feature's retained levels may cover, and the quantile levels for a full sweep.
KEEP_TOP = dict.fromkeys(CATEGORICAL_FEATURES, 0.5) | {"exterior_color": 0.3}
TAUS = (0.1, 0.25, 0.5, 0.75, 0.9)
MEDIAN = (0.5,)

PRICE_MODEL = Formula("price", NUMERIC_FEATURES, CATEGORICAL_FEATURES, KEEP_TOP)
NUMERIC_PRICE_MODEL = Formula("price", NUMERIC_FEATURES)
