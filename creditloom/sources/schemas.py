"""Schemas of the lender's source tables.

``days_*`` and ``months_balance`` are relative to the client's current application, so negative
values are in the past. ``row_seq`` is a row's position in the source export and breaks all ties.
"""

from collections.abc import Mapping
from dataclasses import dataclass

CLIENT_KEY = "sk_id_curr"
CREDIT_KEY = "sk_id_bureau"
CONTRACT_KEY = "sk_id_prev"
LABEL = "target"


def _typed_columns(sql_type: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, sql_type)


# Measures of the applicant's building; each has an average, a mode and a median column.
_BUILDING_MEASURES = (
    "apartments",
    "basementarea",
    "years_beginexpluatation",
    "years_build",
    "commonarea",
    "elevators",
    "entrances",
    "floorsmax",
    "floorsmin",
    "landarea",
    "livingapartments",
    "livingarea",
    "nonlivingapartments",
    "nonlivingarea",
)
# Lookback periods for credit bureau inquiry counts.
_INQUIRY_PERIODS = ("hour", "day", "week", "mon", "qrt", "year")

# The 121 columns of the application form, in export order.
APPLICATION_FORM = {
    CLIENT_KEY: "bigint",
    **_typed_columns(
        "string", "name_contract_type", "code_gender", "flag_own_car", "flag_own_realty"
    ),
    "cnt_children": "int",
    **_typed_columns(
        "double", "amt_income_total", "amt_credit", "amt_annuity", "amt_goods_price"
    ),
    **_typed_columns(
        "string", "name_type_suite", "name_income_type", "name_education_type"
    ),
    **_typed_columns("string", "name_family_status", "name_housing_type"),
    "region_population_relative": "double",
    **_typed_columns("int", "days_birth", "days_employed"),
    "days_registration": "double",
    "days_id_publish": "int",
    "own_car_age": "double",
    **_typed_columns(
        "int", "flag_mobil", "flag_emp_phone", "flag_work_phone", "flag_cont_mobile"
    ),
    **_typed_columns("int", "flag_phone", "flag_email"),
    "occupation_type": "string",
    "cnt_fam_members": "double",
    **_typed_columns("int", "region_rating_client", "region_rating_client_w_city"),
    "weekday_appr_process_start": "string",
    "hour_appr_process_start": "int",
    **_typed_columns("int", "reg_region_not_live_region", "reg_region_not_work_region"),
    **_typed_columns("int", "live_region_not_work_region", "reg_city_not_live_city"),
    **_typed_columns("int", "reg_city_not_work_city", "live_city_not_work_city"),
    "organization_type": "string",
    **_typed_columns("double", "ext_source_1", "ext_source_2", "ext_source_3"),
    **{
        f"{name}_{stat}": "double"
        for stat in ("avg", "mode", "medi")
        for name in _BUILDING_MEASURES
    },
    **_typed_columns("string", "fondkapremont_mode", "housetype_mode"),
    "totalarea_mode": "double",
    **_typed_columns("string", "wallsmaterial_mode", "emergencystate_mode"),
    **_typed_columns("double", "obs_30_cnt_social_circle", "def_30_cnt_social_circle"),
    **_typed_columns("double", "obs_60_cnt_social_circle", "def_60_cnt_social_circle"),
    "days_last_phone_change": "double",
    **{f"flag_document_{number}": "int" for number in range(2, 22)},
    **{f"amt_req_credit_bureau_{period}": "double" for period in _INQUIRY_PERIODS},
}

# Columns required to clean an application, and therefore to score it.
REQUIRED_FORM_COLUMNS = (
    CLIENT_KEY,
    "days_birth",
    "days_employed",
    "days_registration",
    "days_id_publish",
    "amt_income_total",
    "amt_credit",
    "amt_annuity",
    "amt_goods_price",
    "cnt_fam_members",
)
_OPTIONAL_FORM_COLUMNS = tuple(
    name for name in APPLICATION_FORM if name not in REQUIRED_FORM_COLUMNS
)


@dataclass(frozen=True)
class TableSchema:
    """A table's declared columns, their SQL types, and which of them are optional."""

    types: Mapping[str, str]
    optional: tuple[str, ...] = ()

    @property
    def required(self) -> list[str]:
        return [name for name in self.types if name not in self.optional]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {sql_type}" for name, sql_type in self.types.items())


SCHEMAS = {
    "application_train": TableSchema(
        {CLIENT_KEY: "bigint", LABEL: "int", **APPLICATION_FORM}, _OPTIONAL_FORM_COLUMNS
    ),
    "application_test": TableSchema(APPLICATION_FORM, _OPTIONAL_FORM_COLUMNS),
    "application_intake": TableSchema(
        {
            "intake_id": "bigint",
            **_typed_columns("timestamp", "submitted_at", "received_at"),
            **APPLICATION_FORM,
        },
        _OPTIONAL_FORM_COLUMNS,
    ),
    "application_uploads": TableSchema(
        {
            "upload_id": "bigint",
            "file_name": "string",
            "received_at": "timestamp",
            "csv_text": "string",
        }
    ),
    "bureau": TableSchema(
        {
            **_typed_columns("bigint", CREDIT_KEY, CLIENT_KEY),
            **_typed_columns("string", "credit_active", "credit_type"),
            "days_credit": "int",
            "days_credit_enddate": "double",
            "credit_day_overdue": "int",
            **_typed_columns("double", "amt_credit_max_overdue", "amt_credit_sum"),
            **_typed_columns("double", "amt_credit_sum_debt", "amt_annuity"),
        },
        ("credit_type", "days_credit_enddate"),
    ),
    "bureau_balance": TableSchema(
        {CREDIT_KEY: "bigint", "months_balance": "int", "status": "string"}
    ),
    "previous_application": TableSchema(
        {
            **_typed_columns("bigint", CONTRACT_KEY, CLIENT_KEY),
            **_typed_columns("string", "name_contract_type", "name_contract_status"),
            **_typed_columns("double", "amt_application", "amt_credit", "amt_annuity"),
            **_typed_columns("double", "amt_down_payment", "cnt_payment"),
            "days_decision": "int",
        },
        ("name_contract_type", "cnt_payment"),
    ),
    "installments_payments": TableSchema(
        {
            **_typed_columns("bigint", "row_seq", CONTRACT_KEY, CLIENT_KEY),
            "num_instalment_version": "double",
            "num_instalment_number": "int",
            **_typed_columns("double", "days_instalment", "days_entry_payment"),
            **_typed_columns("double", "amt_instalment", "amt_payment"),
            "loaded_at": "timestamp",
        },
        ("loaded_at",),
    ),
    "pos_cash_balance": TableSchema(
        {
            **_typed_columns("bigint", "row_seq", CONTRACT_KEY, CLIENT_KEY),
            "months_balance": "int",
            **_typed_columns("double", "cnt_instalment", "cnt_instalment_future"),
            "name_contract_status": "string",
            **_typed_columns("int", "sk_dpd", "sk_dpd_def"),
        },
        ("cnt_instalment", "cnt_instalment_future", "name_contract_status"),
    ),
    "credit_card_balance": TableSchema(
        {
            **_typed_columns("bigint", "row_seq", CONTRACT_KEY, CLIENT_KEY),
            "months_balance": "int",
            **_typed_columns("double", "amt_balance", "amt_credit_limit_actual"),
            **_typed_columns(
                "double", "amt_drawings_atm_current", "cnt_drawings_atm_current"
            ),
            **_typed_columns(
                "double", "amt_inst_min_regularity", "amt_payment_current"
            ),
            **_typed_columns("int", "sk_dpd", "sk_dpd_def"),
        },
        ("amt_drawings_atm_current", "cnt_drawings_atm_current", "sk_dpd_def"),
    ),
}

HISTORY_TABLES = (
    "bureau",
    "bureau_balance",
    "previous_application",
    "installments_payments",
    "pos_cash_balance",
    "credit_card_balance",
)
TRAINING_TABLES = ("application_train", *HISTORY_TABLES)
SOURCE_TABLES = ("application_train", "application_test", *HISTORY_TABLES)
