"""Schema definitions for the input tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from fitloom.functions.sql import quote


class SchemaError(ValueError):
    """Raised when a table's columns or types cannot be confirmed to match the declared schema."""


class BadCellError(SchemaError):
    """Raised in strict mode when a cell is neither a number nor a missing-value marker."""

    def __init__(self, place: str, column: str, text: str) -> None:
        super().__init__(f"In {place}, {column} is not a number: {text!r}")


@dataclass(frozen=True)
class Table:
    """A table definition, where ``columns`` maps column names to SQL types.

    ``headers`` maps columns to alternative CSV header names. Columns with a SQL expression in
    ``defaults`` are optional in CSV files. A non-null default is a placeholder for an ID, which is safe
    only if ``key`` remains unique.
    """

    name: str
    columns: Mapping[str, str]
    headers: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)
    key: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{quote(name)} {dtype}" for name, dtype in self.columns.items()
        )


# Questionnaire variables: student planning capacity, background and difficulty ratings,
# followed by teacher and school principal responses.
PLAN_CAPACITY = "is18c_plan_capacity"
BACKGROUND = (
    "asdage",
    "sex_female",
    "is34_lang",
    "prnt_ed_m",
    "is17g_miss_meals",
    "is01_prop_sch_time",
    "is09_comm_modes",
    "is21_teach_sup",
    "is18e_adult_help",
)
ITEMS = (
    "is14a",
    "is14c",
    "is14k",
    "is17a",
    "is17c",
    "is17e",
    "is25a",
    "is25b",
    "is25c",
    "is25d",
    "is25e",
    "is25f",
    "is25g",
    "is25h",
    "is25j",
)
TEACHER_MEASURES = ("it05f_indiv", "it06d_indep")
SCHOOL_ANSWERS = (
    "ip13d_prnt_sup",
    "ip21_remote_prep",
    "ip34_locale_size",
    "ip34a_public",
    "ip1g35c_prop_disadvan",
    "ip03_tech",
)

# National accounts measures mapped to their published headers: levels used to derive features, then
# supplementary measures. The consumption header appears twice in a file; the duplicate gets the suffix ".1".
LEVEL_HEADERS = {
    "income": "Personal income",
    "consumption": "Personal consumption expenditures",
    "wages": "Wages and salaries",
    "compensation": "Compensation of employees",
    "gdp": "Gross domestic product",
    "disposable": "Disposable personal income",
    "saving": "Personal saving",
    "transfers": "Personal current transfer receipts",
    "taxes": "Personal current taxes",
}
SIDE_HEADERS = {
    "saving_pct": "Personal saving as a percentage of disposable personal income",
    "consumption_1": "Personal consumption expenditures.1",
    "supplements": "Supplements to wages and salaries",
    "rental_income": "Rental income of persons with capital consumption adjustment",
    "interest_income": "Personal interest income",
    "dividend_income": "Personal dividend income",
    "social_benefits": "Government social benefits to persons",
    "social_security": "Social security",
    "medicare": "Medicare",
    "medicaid": "Medicaid",
    "unemployment": "Unemployment insurance",
    "durables": "Durable goods",
    "nondurables": "Nondurable goods",
    "services": "Services",
    "private_investment": "Gross private domestic investment",
    "fixed_investment": "Fixed investment",
    "government_spending": "Government consumption expenditures and gross investment",
    "proprietors_income": "Proprietors' income with inventory valuation and capital consumption adjustments",
}
ACCOUNT_HEADERS = {"acct_year": "Year"} | LEVEL_HEADERS | SIDE_HEADERS
LEVELS = tuple(LEVEL_HEADERS)
SIDE_MEASURES = tuple(SIDE_HEADERS)
MEASURES = LEVELS + SIDE_MEASURES

STUDENTS = Table(
    "students",
    {
        "idstud": "bigint",
        "idschool": "bigint",
        "totwgts": "double",
        PLAN_CAPACITY: "int",
    }
    | dict.fromkeys(BACKGROUND, "double")
    | dict.fromkeys(ITEMS, "int")
    | {"submitted_at": "timestamp_ntz"},
    defaults={"submitted_at": "NULL"},
)
TEACHERS = Table(
    "teachers",
    {"idteach": "bigint", "idschool": "bigint"}
    | dict.fromkeys(TEACHER_MEASURES, "double")
    | {"submitted_at": "timestamp_ntz"},
    defaults={"idteach": "NULL", "submitted_at": "NULL"},
)
SCHOOLS = Table(
    "schools", {"idschool": "bigint"} | dict.fromkeys(SCHOOL_ANSWERS, "int")
)

YEARLY_ACCOUNTS = Table(
    "yearly_accounts",
    {"record_id": "bigint", "economy_id": "bigint", "acct_year": "int"}
    | dict.fromkeys(MEASURES, "string")
    | {"released_at": "timestamp_ntz"},
    headers=ACCOUNT_HEADERS,
    defaults={"record_id": "0", "economy_id": "0", "released_at": "NULL"},
    key=("economy_id", "acct_year"),
)
ACCOUNT_FILES = Table(
    "account_files", {"file_id": "bigint", "economy_id": "bigint", "csv_text": "string"}
)
ACCOUNT_BOOKS = Table("account_books", {"book_id": "bigint", "xlsx_bytes": "binary"})

INDICATOR_POINTS = Table(
    "indicator_points",
    {
        "point_id": "bigint",
        "series_id": "bigint",
        "observed_at": "timestamp_ntz",
        "amount": "double",
    },
)
CHILD_HEIGHTS = Table(
    "child_heights",
    {
        "child_id": "bigint",
        "clinic_id": "bigint",
        "height_feet": "double",
        "age_months": "double",
        "biological_sex": "string",
        "height_birth_feet": "double",
        "measured_at": "timestamp_ntz",
    },
    defaults={"child_id": "NULL", "clinic_id": "NULL", "measured_at": "NULL"},
)
ORDERS = Table(
    "orders",
    {
        "o_totalprice": "double",
        "o_orderdate": "timestamp_ntz",
        "o_orderpriority": "string",
    },
)
