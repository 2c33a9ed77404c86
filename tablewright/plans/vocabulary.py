"""Column names and codes shared across jobs.

``ROLL_*`` refers to the assessment roll (the properties table), and ``HOME_*`` to the cleaned single-family sales.
"""

PARCEL_ID = "parcelid"
CITY_ID = "regionidcity"
LOCATION_COLUMNS = ("lat", "long")
SALE_DATE = "transactiondate"
# Composite key for cleaned sales. Uses the log error rather than the date, because a parcel can sell twice in a day.
SALE_KEY = (PARCEL_ID, "logerror")
STUDY_YEAR = 2017

SINGLE_FAMILY = "Single Family Residential"
# County names keyed by FIPS code.
COUNTIES = {6037: "LA", 6059: "Orange", 6111: "Ventura"}
# Sentinel value for missing building quality, replaced during imputation.
UNKNOWN_QUALITY = -1.0

ROLL_TARGET = "assessed_value"
ROLL_FEATURES = (
    "bathroomcnt",
    "bedroomcnt",
    "has_pool",
    "finished_area",
    "lot_area",
    "build_year",
    "county_orange",
    "county_ventura",
)

HOME_TARGET = "property_value"
HOME_FEATURES = (
    "bathrooms",
    "bedrooms",
    "has_pool",
    "square_feet",
    "lot_size_sqft",
    "year_built",
    "county_orange",
    "county_ventura",
)

AGE_AND_INCOME_COLUMNS = ("age", "annual_income")
FLOWER_FEATURES = ("sepal_length", "sepal_width", "petal_length", "petal_width")
