"""Column lists and declared schemas of readings, exports and historian records."""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 columns of a reading line, in the order the metering service exports them.
READING_COLUMNS = [
    "Account_ID",
    "Register_Number",
    "Meter_ID",
    "Location_Name",
    "Endpoint_SN",
    "Flow",
    "Flow_Unit",
    "Flow_Time",
    "Encoder_Read",
    "Meter_SN",
    "Register_Resolution",
    "Endpoint_Status",
    "Battery_Level",
    "Signal_Strength",
    "Current_Leak_Start_Date",
    "Current_Leak_Rate",
]

# Columns that may be blank on a clean line; every other reading column is required.
OPTIONAL_COLUMNS = ["Register_Number", "Current_Leak_Start_Date", "Current_Leak_Rate"]

REQUIRED_COLUMNS = [c for c in READING_COLUMNS if c not in OPTIONAL_COLUMNS]

# The reading key: one row per account, location and quarter hour.
KEY_COLUMNS = ["Account_ID", "Location_Name", "Flow_Time"]

PAYLOAD_COLUMNS = [c for c in READING_COLUMNS if c not in KEY_COLUMNS]

# Bookkeeping columns every landed line carries: the export that delivered it
# and its line number within that export's file (header = line 1).
LINE_ID_COLUMNS = ["export_id", "line_no"]

RAW_LINE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in READING_COLUMNS]
    + [
        T.StructField("export_id", T.LongType(), True),
        T.StructField("line_no", T.IntegerType(), True),
    ]
)

RAW_READING_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in READING_COLUMNS]
)

_TYPED = {
    "Flow": T.DoubleType(),
    "Flow_Time": T.TimestampNTZType(),
    "Current_Leak_Start_Date": T.TimestampNTZType(),
    "Current_Leak_Rate": T.DoubleType(),
}

TYPED_READING_SCHEMA = T.StructType(
    [T.StructField(c, _TYPED.get(c, T.StringType()), True) for c in READING_COLUMNS]
)

# Text format of Flow_Time and Current_Leak_Start_Date in an export.
FLOW_TIME_FORMAT = "yyyy-MM-dd HH:mm"

REPORT_EXPORTS_SCHEMA = T.StructType(
    [
        T.StructField("export_id", T.LongType(), True),
        T.StructField("portal", T.StringType(), True),
        T.StructField("window_kind", T.StringType(), True),
        T.StructField("start_date", T.DateType(), True),
        T.StructField("end_date", T.DateType(), True),
        T.StructField("resolution", T.StringType(), True),
        T.StructField("unit", T.StringType(), True),
        T.StructField("header_columns", T.StringType(), True),
        T.StructField("requested_at", T.TimestampNTZType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("final_state", T.StringType(), True),
    ]
)

# ---------------------------------------------------------------------------
# Historian record shapes.  The narrow record is a tag, a time and a value with
# the device diagnostics of the reading; the wide record adds 29 columns of
# asset metadata; the indexed shapes put a dense row index first.
# ---------------------------------------------------------------------------

# Narrow historian record: column name and declared length (-1 = unspecified).
NARROW_FIELDS = [
    ("BUSINESS_DATE", T.TimestampNTZType(), -1),
    ("PLANT_ID", T.StringType(), 7),
    ("QUALITY", T.StringType(), -1),
    ("SHORT_NAME", T.StringType(), 38),
    ("UTC", T.StringType(), -1),
    ("VALUE", T.DoubleType(), -1),
    ("DATA_LOAD_DATE", T.DateType(), -1),
    ("ITEMFQN", T.StringType(), 90),
    ("_Encoder_Read_", T.StringType(), -1),
    ("_Register_Resolution_", T.StringType(), 5),
    ("_Endpoint_Status_", T.StringType(), 8),
    ("_Battery_Level_", T.StringType(), 6),
    ("_Signal_Strength_", T.StringType(), 6),
    ("_Current_Leak_Start_Date_", T.StringType(), 18),
    ("_Current_Leak_Rate_", T.StringType(), 6),
    ("_Register_Number_", T.StringType(), 2),
    ("_Meter_SN_", T.StringType(), 11),
]

# Asset metadata columns of the wide historian record, with declared lengths.
METADATA_FIELDS = [
    ("Location", T.StringType(), 11),
    ("Location_Description", T.StringType(), 9),
    ("Equipment_Type", T.StringType(), 21),
    ("Utility_Type", T.StringType(), 22),
    ("Engineering_Units", T.StringType(), 7),
    ("Balance_In_Out", T.StringType(), 0),
    ("Balance_System", T.StringType(), 10),
    ("Balance_Stage", T.StringType(), 11),
    ("Description_1", T.StringType(), 49),
    ("Description_2", T.StringType(), 18),
    ("Property_ID", T.IntegerType(), 3),
    ("Asset_ID", T.StringType(), 5),
    ("Building_Type", T.StringType(), 10),
    ("Lineage", T.StringType(), 174),
    ("Vendor", T.StringType(), 7),
    ("Historian", T.StringType(), 13),
    ("Old_Data", T.StringType(), 6),
    ("Bldg_Group_Range_High", T.StringType(), 3),
    ("Bldg_Group_Range_Low", T.StringType(), 3),
    ("Min", T.StringType(), 3),
    ("Max", T.StringType(), 3),
    ("Expected", T.StringType(), 10),
    ("Future_1", T.StringType(), 0),
    ("Future_2", T.StringType(), 0),
    ("Future_3", T.StringType(), 0),
    ("Future_4", T.StringType(), 0),
    ("Future_5", T.StringType(), 0),
    ("GEO_Code", T.StringType(), 24),
    ("Notes", T.StringType(), 36),
]

METADATA_COLUMNS = [name for name, _, _ in METADATA_FIELDS]

# Date patterns declared for the two date columns of the historian record.
# The declared BUSINESS_DATE pattern has minutes and seconds but no hour, so the
# hour-bearing form below is used when text has to be parsed or written.
BUSINESS_DATE_PATTERN = "MM/d/yyyy HH:mm"
DATA_LOAD_DATE_PATTERN = "dd-MM-yyyy"


DATE_PATTERNS = {"BUSINESS_DATE": BUSINESS_DATE_PATTERN, "DATA_LOAD_DATE": DATA_LOAD_DATE_PATTERN}


def _struct(fields) -> T.StructType:
    """Fields with their declared length and, for dates, the pattern of their text."""
    return T.StructType(
        [
            T.StructField(name, dtype, True, {"length": length} | ({"pattern": DATE_PATTERNS[name]} if name in DATE_PATTERNS else {}))
            for name, dtype, length in fields
        ]
    )


_INDEX = [("index", T.LongType(), -1)]

NARROW_SCHEMA = _struct(NARROW_FIELDS)
INDEXED_NARROW_SCHEMA = _struct(_INDEX + NARROW_FIELDS)
# The wide record drops _Meter_SN_ and appends the asset metadata.
_WIDE_FIELDS = [f for f in NARROW_FIELDS if f[0] != "_Meter_SN_"] + METADATA_FIELDS
WIDE_SCHEMA = _struct(_WIDE_FIELDS)
INDEXED_WIDE_SCHEMA = _struct(_INDEX + _WIDE_FIELDS)

SHAPES = {
    "narrow": NARROW_SCHEMA,
    "indexed_narrow": INDEXED_NARROW_SCHEMA,
    "wide": WIDE_SCHEMA,
    "indexed_wide": INDEXED_WIDE_SCHEMA,
    "reading": TYPED_READING_SCHEMA,
}
