"""Declared tables, API datasets and quality rules of the warehouse.

These are plain data: operators take them as arguments, so a new dataset or
rule is added here without touching any job code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LIFE = "생명"  # company_type of life insurers
NONLIFE = "손해"  # company_type of non-life insurers
TOTAL_ASSETS_ACCOUNT = "총자산"  # finance account name that holds total assets


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    limit: int | None = None  # character limit of a VARCHAR/CHAR column
    nullable: bool = True


def _text(name: str, limit: int | None, nullable: bool = True) -> Column:
    return Column(name, T.StringType(), limit, nullable)


def _long(name: str, nullable: bool = True) -> Column:
    return Column(name, T.LongType(), None, nullable)


def _int(name: str) -> Column:
    return Column(name, T.IntegerType(), None, False)


RATIO_TYPE = T.DecimalType(10, 4)


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    primary_key: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    partition_column: str | None = None

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")


def _fact(name: str, *middle: Column) -> TableSpec:
    return TableSpec(
        name,
        (_long("id", nullable=False), _text("date_key", 8), *middle,
         Column("created_at", T.TimestampNTZType())),
        primary_key=("id",),
        partition_column="date_key",
    )


TABLES: dict[str, TableSpec] = {t.name: t for t in [
    TableSpec(
        "dim_date",
        (_text("date_key", 8, False), Column("full_date", T.DateType(), None, False),
         _int("year"), _int("month"), _int("day"), _int("quarter"), _int("week_of_year"),
         _int("day_of_week"), Column("is_weekend", T.BooleanType(), None, False),
         Column("created_at", T.TimestampNTZType())),
        primary_key=("date_key",),
    ),
    TableSpec(
        "dim_insurance_company",
        (_long("company_id", nullable=False), _text("company_name", 100, False),
         _text("company_type", 20), Column("created_at", T.TimestampNTZType())),
        primary_key=("company_id",),
        unique=(("company_name",),),
    ),
    TableSpec(
        "dim_insurance_type",
        (_long("type_id", nullable=False), _text("type_name", 100, False),
         _text("type_category", 50)),
        primary_key=("type_id",),
        unique=(("type_name", "type_category"),),
    ),
    _fact("fact_auto_contract", _text("ins_type", 50), _text("coverage", 50), _text("sex", 10),
          _text("age_group", 20), _text("origin", 20), _text("car_type", 20),
          _long("join_cnt"), _long("elapsed_premium")),
    _fact("fact_auto_loss", _text("ins_type", 50), _text("coverage", 50), _text("car_type", 20),
          _long("loss_amount"), _long("injury_cnt"), _long("death_cnt")),
    _fact("fact_auto_victim", _text("death_injury_type", 10), _text("is_disabled", 1),
          _text("injury_level", 10), _text("disability_level", 10), _long("person_cnt")),
    _fact("fact_life_general", _text("company_name", 100), _text("title", 200),
          _text("employee_type", 50), _long("person_cnt"), _long("employee_cnt")),
    _fact("fact_life_finance", _text("company_name", 100), _text("account_code", 50),
          _text("account_name", 200), _long("amount"), Column("ratio", RATIO_TYPE)),
    _fact("fact_life_business", _text("company_name", 100), _text("contract_type_code", 50),
          _text("contract_type_name", 200), _long("quarter_amount"), _long("quarter_cnt")),
    _fact("fact_life_kpi", _text("company_name", 100), _text("kpi_code", 50),
          _text("kpi_name", 200), _long("kpi_amount")),
    _fact("fact_nonlife_general", _text("company_name", 100), _text("title", 200),
          _text("employee_type", 50), _long("person_cnt"), _long("employee_cnt")),
    _fact("fact_nonlife_finance", _text("company_name", 100), _text("account_code", 50),
          _text("account_name", 200), _long("amount"), Column("ratio", RATIO_TYPE)),
    _fact("fact_nonlife_business", _text("company_name", 100), _text("ins_type_code", 50),
          _text("ins_type_name", 200), _long("amount")),
    _fact("fact_nonlife_kpi", _text("company_name", 100), _text("kpi_code", 50),
          _text("kpi_name", 200), _text("kpi_value", None)),
    TableSpec(
        "mart_monthly_summary",
        (_long("id", nullable=False), _text("date_key", 8), _text("company_name", 100),
         _text("company_type", 20), _long("total_employee_cnt"), _long("total_asset"),
         _long("new_contract_cnt"), Column("updated_at", T.TimestampNTZType())),
        primary_key=("id",),
        partition_column="date_key",
    ),
]}

# Company-level fact tables held by the warehouse for life and non-life insurers.
COMPANY_FACTS = (
    "fact_life_general", "fact_life_finance", "fact_life_business", "fact_life_kpi",
    "fact_nonlife_general", "fact_nonlife_finance", "fact_nonlife_business", "fact_nonlife_kpi",
)
AUTO_FACTS = ("fact_auto_contract", "fact_auto_loss", "fact_auto_victim")
ALL_FACTS = AUTO_FACTS + COMPANY_FACTS


def sector_of(table: str) -> str | None:
    if table.startswith("fact_life_"):
        return LIFE
    if table.startswith("fact_nonlife_"):
        return NONLIFE
    return None


# ---------------------------------------------------------------------------
# Quality rules: required columns and business keys per fact table.

@dataclass(frozen=True)
class QualityRule:
    table: str
    required: tuple[str, ...]
    business_key: tuple[str, ...]


QUALITY_RULES: dict[str, QualityRule] = {r.table: r for r in [
    QualityRule("fact_auto_contract", ("date_key", "ins_type", "coverage"),
                ("date_key", "ins_type", "coverage", "sex", "age_group", "origin", "car_type")),
    QualityRule("fact_auto_loss", ("date_key", "ins_type", "coverage", "car_type"),
                ("date_key", "ins_type", "coverage", "car_type")),
    QualityRule("fact_auto_victim", ("date_key", "death_injury_type", "injury_level"),
                ("date_key", "death_injury_type", "is_disabled", "injury_level", "disability_level")),
    QualityRule("fact_life_general", ("date_key", "company_name", "employee_type"),
                ("date_key", "company_name", "title", "employee_type")),
    QualityRule("fact_life_finance", ("date_key", "company_name", "account_code"),
                ("date_key", "company_name", "account_code")),
    QualityRule("fact_life_business", ("date_key", "company_name", "contract_type_code"),
                ("date_key", "company_name", "contract_type_code")),
    QualityRule("fact_life_kpi", ("date_key", "company_name", "kpi_code"),
                ("date_key", "company_name", "kpi_code")),
    QualityRule("fact_nonlife_general", ("date_key", "company_name", "employee_type"),
                ("date_key", "company_name", "title", "employee_type")),
    QualityRule("fact_nonlife_finance", ("date_key", "company_name", "account_code"),
                ("date_key", "company_name", "account_code")),
    QualityRule("fact_nonlife_business", ("date_key", "company_name", "ins_type_code"),
                ("date_key", "company_name", "ins_type_code")),
    QualityRule("fact_nonlife_kpi", ("date_key", "company_name", "kpi_code"),
                ("date_key", "company_name", "kpi_code")),
]}

# Code column of each company fact: the last part of its business key.
CODE_COLUMN = {t: QUALITY_RULES[t].business_key[-1] for t in COMPANY_FACTS}
CODE_COLUMN.update({
    "fact_life_general": "employee_type", "fact_nonlife_general": "employee_type",
})


# ---------------------------------------------------------------------------
# API datasets: one paginated operation each, mapped into one fact table.

TEXT, INT, RATIO, KPI_TEXT, CONST = "text", "int", "ratio", "kpi_text", "const"


@dataclass(frozen=True)
class Field:
    target: str
    kind: str  # TEXT, INT, RATIO, KPI_TEXT or CONST
    source: str | None = None  # item field name; the constant's value for CONST


@dataclass(frozen=True)
class DatasetSpec:
    operation: str
    table: str
    title: str | None  # response table to pick; None takes the first table
    period_param: str  # request parameter that carries the period
    fields: tuple[Field, ...] = field(default_factory=tuple)

    def sources_of(self, *kinds: str) -> list[str]:
        seen: list[str] = []
        for f in self.fields:
            if f.kind in kinds and f.source not in seen:
                seen.append(f.source)
        return seen


# Response table titles of the company datasets, exactly as the API names them
# (spacing included; the life and non-life titles differ in spacing).
LIFE_GENERAL_TITLE = "생보_일반현황_임직원 및 설계사 현황"
LIFE_FINANCE_TITLE = "생보_재무현황_요약재무상태표(자산-전체)"
LIFE_BUSINESS_TITLE = "생보_주요영업활동_신계약"
LIFE_KPI_TITLE = "생보_주요경영지표_자본적정성"
NONLIFE_GENERAL_TITLE = "손보_일반현황_임직원및설계사현황"
NONLIFE_FINANCE_TITLE = "손보_재무현황_요약재무상태표(자산-전체)"
NONLIFE_BUSINESS_TITLE = "손보_주요영업활동_보험종류별 경과손해율"
NONLIFE_KPI_TITLE = "손보_주요경영지표_자본적정성"


def _general(title: str) -> tuple[Field, ...]:
    return (Field("company_name", TEXT, "fncoNm"), Field("title", CONST, title),
            Field("employee_type", TEXT, "xcsmPlnpnDcdNm"),
            Field("person_cnt", INT, "xcsmPlnpnCnt"), Field("employee_cnt", INT, "xcsmPlnpnCnt"))


def _finance() -> tuple[Field, ...]:
    return (Field("company_name", TEXT, "fncoNm"),
            Field("account_code", TEXT, "astSmryStfnpsAcitCd"),
            Field("account_name", TEXT, "astSmryStfnpsAcitCdNm"),
            Field("amount", INT, "astSmryStfnpsAcitAmt"),
            Field("ratio", RATIO, "astSmryStfnpsAcitCmpsRto"))


DATASETS: dict[str, DatasetSpec] = {d.operation: d for d in [
    DatasetSpec("getContractInfo", "fact_auto_contract", None, "likeIsuCmpyOfrYm", (
        Field("ins_type", TEXT, "insTypeNm"), Field("coverage", TEXT, "covgNm"),
        Field("sex", TEXT, "sexNm"), Field("age_group", TEXT, "ageNm"),
        Field("origin", TEXT, "domesticImportNm"), Field("car_type", TEXT, "carTypeNm"),
        Field("join_cnt", INT, "joinCnt"), Field("elapsed_premium", INT, "elpsPrm"))),
    DatasetSpec("getLosCircumstance", "fact_auto_loss", None, "likeIsuCmpyOfrYm", (
        Field("ins_type", TEXT, "insTypeNm"), Field("coverage", TEXT, "covgNm"),
        Field("car_type", TEXT, "carTypeNm"), Field("loss_amount", INT, "lossAmt"),
        Field("injury_cnt", INT, "injrCnt"), Field("death_cnt", INT, "deathCnt"))),
    DatasetSpec("getVictimInfo", "fact_auto_victim", None, "likeAtmbAcdnCnlsYm", (
        Field("death_injury_type", TEXT, "dthInjrTypeNm"), Field("is_disabled", TEXT, "dablYn"),
        Field("injury_level", TEXT, "injrGrdNm"), Field("disability_level", TEXT, "dablGrdNm"),
        Field("person_cnt", INT, "personCnt"))),
    DatasetSpec("getLifeInsuCompGeneInfo", "fact_life_general", LIFE_GENERAL_TITLE, "basYm",
                _general(LIFE_GENERAL_TITLE)),
    DatasetSpec("getLifeInsuCompFinaInfo", "fact_life_finance", LIFE_FINANCE_TITLE, "basYm",
                _finance()),
    DatasetSpec("getLifeInsuCompMajoBusiActi", "fact_life_business", LIFE_BUSINESS_TITLE, "basYm", (
        Field("company_name", TEXT, "fncoNm"), Field("contract_type_code", TEXT, "spacsbDcd"),
        Field("contract_type_name", TEXT, "spacsbDcdNm"),
        Field("quarter_amount", INT, "spacsbClsfThqrAmt"),
        Field("quarter_cnt", INT, "spacsbClsfThqrCcnt"))),
    DatasetSpec("getLifeInsuCompKeyManaIndi", "fact_life_kpi", LIFE_KPI_TITLE, "basYm", (
        Field("company_name", TEXT, "fncoNm"), Field("kpi_code", TEXT, "cpaqItemCd"),
        Field("kpi_name", TEXT, "cpaqItemCdNm"), Field("kpi_amount", INT, "cpaqItemAmt"))),
    DatasetSpec("getNonlInsuCompGeneInfo", "fact_nonlife_general", NONLIFE_GENERAL_TITLE, "basYm",
                _general(NONLIFE_GENERAL_TITLE)),
    DatasetSpec("getNonlInsuCompFinaInfo", "fact_nonlife_finance", NONLIFE_FINANCE_TITLE, "basYm",
                _finance()),
    DatasetSpec("getNonlInsuCompMajoBusiActi", "fact_nonlife_business", NONLIFE_BUSINESS_TITLE,
                "basYm", (
        Field("company_name", TEXT, "fncoNm"), Field("ins_type_code", TEXT, "isuKindElpsLosRatDcd"),
        Field("ins_type_name", TEXT, "isuKindElpsLosRatDcdNm"),
        Field("amount", INT, "isuKindElpsLosRatClsfAmt"))),
    DatasetSpec("getNonlInsuCompKeyManaIndi", "fact_nonlife_kpi", NONLIFE_KPI_TITLE, "basYm", (
        Field("company_name", TEXT, "fncoNm"), Field("kpi_code", TEXT, "cpaqItemCd"),
        Field("kpi_name", TEXT, "cpaqItemCdNm"), Field("kpi_value", KPI_TEXT, "cpaqItemValCtt"))),
]}

AUTO_DATASETS = ("getContractInfo", "getLosCircumstance", "getVictimInfo")
LIFE_DATASETS = ("getLifeInsuCompGeneInfo", "getLifeInsuCompFinaInfo",
                 "getLifeInsuCompMajoBusiActi", "getLifeInsuCompKeyManaIndi")
NONLIFE_DATASETS = ("getNonlInsuCompGeneInfo", "getNonlInsuCompFinaInfo",
                    "getNonlInsuCompMajoBusiActi", "getNonlInsuCompKeyManaIndi")

DATASET_OF_TABLE = {d.table: d.operation for d in DATASETS.values()}

# API request defaults: rows per page and response format.
PAGE_SIZE = 500
RESULT_TYPE = "json"
