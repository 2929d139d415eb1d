"""Fixed schemas and constants of the profile and job-status tables.

Schemas are always passed explicitly when reading; they are never inferred.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 16 free-text profile columns, in table order.
PROFILE_TEXT_COLUMNS = [
    "employee_title",
    "employee_username",
    "employee_gender",
    "employee_dateOfBirth",
    "employee_address",
    "employee_state",
    "employee_country",
    "employee_maritalStatus",
    "employee_qualification",
    "employee_exp",
    "employee_skills",
    "employee_certification",
    "employee_pan",
    "employee_mobile_number",
    "employee_language",
    "employee_email",
]
PROFILE_KEY = "employee_id"
PROFILE_COLUMNS = [PROFILE_KEY] + PROFILE_TEXT_COLUMNS

# Add-form and edit-form field names, in the order of PROFILE_TEXT_COLUMNS.
FORM_FIELDS = [
    "Title",
    "Username",
    "Gender",
    "DateOfBirth",
    "Address",
    "State",
    "Country",
    "maritalStatus",
    "qualification",
    "exp",
    "skills",
    "certificate",
    "pan",
    "mobile_number",
    "language",
    "email",
]

# Marital statuses offered by the add form's drop-down list.
MARITAL_STATUSES = ["Single", "Married", "Single Mother", "Single Father"]

# Widest value a text column may store (the store's default column width).
MAX_TEXT_LENGTH = 255

JOB_KEY = "id"
JOB_TEXT_COLUMNS = ["job_id", "job_description", "job_status", "contact_person_details"]
JOB_COLUMNS = [JOB_KEY] + JOB_TEXT_COLUMNS

# Wire (JSON) keys of the job columns, as the job listing reads them.
JOB_WIRE_KEYS = {
    "id": "id",
    "job_id": "job_Id",
    "job_description": "job_Description",
    "job_status": "job_Status",
    "contact_person_details": "contact_Person_Details",
}

# The constant row the job listing can append: job id, description, status, contact.
FIXED_JOB_ROW = ("175", "Full Stack Developer", "Rejected", "")

# Write operations a change log may carry.
CHANGE_OPS = ["insert", "update", "delete_id", "delete_email"]


def _text(names):
    return [StructField(n, StringType(), True) for n in names]


PROFILE_SCHEMA = StructType([StructField(PROFILE_KEY, LongType(), False)] + _text(PROFILE_TEXT_COLUMNS))

JOB_SCHEMA = StructType([StructField(JOB_KEY, LongType(), False)] + _text(JOB_TEXT_COLUMNS))

CHANGE_SCHEMA = StructType(
    [
        StructField("seq", LongType(), False),
        StructField("received_at", TimestampType(), True),
        StructField("sent_at", TimestampType(), True),
        StructField("op", StringType(), True),
        StructField("key_email", StringType(), True),
        StructField(PROFILE_KEY, LongType(), True),
    ]
    + _text(PROFILE_TEXT_COLUMNS)
)

REQUEST_BODY_SCHEMA = StructType(
    [
        StructField("body_id", LongType(), False),
        StructField("received_at", TimestampType(), True),
        StructField("method", StringType(), True),
        StructField("endpoint", StringType(), True),
        StructField("path_value", StringType(), True),
        StructField("body", StringType(), True),
    ]
)

FORM_ENTRY_SCHEMA = StructType(
    [
        StructField("submission_id", LongType(), False),
        StructField("submitted_at", TimestampType(), True),
        StructField(PROFILE_KEY, LongType(), True),
    ]
    + _text(FORM_FIELDS)
)

LOOKUP_SCHEMA = StructType(
    [
        StructField("request_id", LongType(), False),
        StructField("requested_at", TimestampType(), True),
        StructField("key_email", StringType(), True),
    ]
)

EDIT_SCHEMA = StructType(
    [
        StructField("seq", LongType(), False),
        StructField("edited_at", TimestampType(), True),
        StructField("key_email", StringType(), True),
        StructField("patch", MapType(StringType(), StringType(), True), True),
    ]
)

LISTING_REQUEST_SCHEMA = StructType(
    [
        StructField("request_id", LongType(), False),
        StructField("requested_at", TimestampType(), True),
        StructField("listing", StringType(), True),
        StructField("search_text", StringType(), True),
        StructField("order_column", StringType(), True),
        StructField("descending", BooleanType(), True),
        StructField("page", LongType(), True),
        StructField("page_size", LongType(), True),
    ]
)

LEGACY_PROFILE_SCHEMA = StructType(
    [
        StructField(PROFILE_KEY, LongType(), False),
        StructField("employee_username", StringType(), True),
        StructField("employee_email", StringType(), True),
        StructField("employee_exp", LongType(), True),
        StructField("employee_skills", StringType(), True),
        StructField("employee_phone", StringType(), True),
        StructField("exported_by", StringType(), True),
    ]
)

OUTCOME_SCHEMA = StructType(
    [
        StructField("seq", LongType(), False),
        StructField("op", StringType(), True),
        StructField("status", StringType(), False),
        StructField("ok", BooleanType(), False),
        StructField("rows_affected", LongType(), False),
    ]
)

VALIDATION_SCHEMA = StructType(
    [
        StructField("seq", LongType(), False),
        StructField("errors", ArrayType(StringType(), False), False),
        StructField("warnings", ArrayType(StringType(), False), False),
    ]
)

# Schema of each table by its file name.
TABLE_SCHEMAS = {
    "profiles": PROFILE_SCHEMA,
    "jobs": JOB_SCHEMA,
    "changes": CHANGE_SCHEMA,
    "request_bodies": REQUEST_BODY_SCHEMA,
    "form_entries": FORM_ENTRY_SCHEMA,
    "lookups": LOOKUP_SCHEMA,
    "edits": EDIT_SCHEMA,
    "listing_requests": LISTING_REQUEST_SCHEMA,
    "legacy_profiles": LEGACY_PROFILE_SCHEMA,
}
