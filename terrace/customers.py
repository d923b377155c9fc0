"""The customer entity: its schema, cleaning rules, quality checks and reporting dimensions."""

from terrace.operators.quality import InDomain, NotBlank, NotNull, Unique
from terrace.spec import TableSpec

ACTIVE, INACTIVE = "ACTIVE", "INACTIVE"
STATUSES = (ACTIVE, INACTIVE)

# Sentinel value the source system stores when a customer provided no email address.
PLACEHOLDER_EMAIL = "noemail@unknown.invalid"

CUSTOMERS = TableSpec(
    columns={
        "customer_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "email": "string",
        "city": "string",
        "state": "string",
        "country": "string",
        "signup_date": "date",
        "status": "string",
        "updated_at": "timestamp_ntz",
    },
    keys=("customer_id",),
    order="updated_at",
    required=("email",),
    trim=("first_name", "last_name", "email", "city", "state", "country", "status"),
    upper=("status",),
)

CUSTOMER_CHECKS = (
    NotNull("null_customer_ids", "customer_id"),
    NotBlank("null_emails", "email"),
    Unique("duplicate_customer_ids", ("customer_id",)),
    InDomain("invalid_statuses", "status", STATUSES),
    NotNull("null_signup_dates", "signup_date"),
)

DIMENSIONS = ("city", "state", "status")
