"""Explicit schemas for the upstream tables. Schema inference is never used."""

from pyspark.sql import Column
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INTEGER = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()
MONEY = DecimalType(18, 2)


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def cast_to(schema: StructType) -> list[Column]:
    """Return expressions that select the schema's columns by name and cast them to its types."""
    return [col(field.name).cast(field.dataType).alias(field.name) for field in schema]


_BRIDGE_LIST = schema_of(
    pat_id=TEXT,
    enroll_status_name=TEXT,
    enroll_start_dt=TIME,
    enroll_end_dt=TIME,
    loaded_at=DATE,
)

SCHEMAS = {
    "encounters": schema_of(
        pat_id=TEXT,
        hsp_account_id=INTEGER,
        pat_enc_csn_id=INTEGER,
        contact_date=TIME,
        enc_type_nm=TEXT,
        department_name=TEXT,
        department_specialty=TEXT,
        appt_time=TIME,
        appt_status_nm=TEXT,
        rsn_for_visit_list=TEXT,
        other_rsn_list=TEXT,
        adt_arrival_time=TIME,
        hosp_admsn_time=TIME,
        inp_adm_date=TIME,
        op_adm_date=TIME,
        emer_adm_date=TIME,
        hosp_disch_time=TIME,
        tot_chgs=MONEY,
        visit_prov_id=TEXT,
        pcp_prov_id=TEXT,
        admission_prov_id=TEXT,
        bill_attend_prov_id=TEXT,
        product_type_nm=TEXT,
        payor_name=TEXT,
        loaded_at=DATE,
    ),
    "patients": schema_of(
        pat_id=TEXT,
        pat_mrn_id=INTEGER,
        birth_date=TIME,
        pat_sex=TEXT,
        ethnic_group_nm=TEXT,
        patient_race=TEXT,
        language_nm=TEXT,
        marital_status_nm=TEXT,
        loaded_at=DATE,
    ),
    "diagnoses": schema_of(
        pat_id=TEXT,
        pat_enc_csn_id=INTEGER,
        contact_date=TIME,
        current_icd10_list=TEXT,
        dx_name=TEXT,
        loaded_at=DATE,
    ),
    "medications": schema_of(
        pat_id=TEXT,
        pat_enc_csn_id=INTEGER,
        order_inst=TIME,
        start_date=TIME,
        end_date=TIME,
        discon_time=TIME,
        ordering_mode_nm=TEXT,
        order_status_nm=TEXT,
        order_class_nm=TEXT,
        atc_code=TEXT,
        atc_title=TEXT,
        loaded_at=DATE,
    ),
    "flowsheets": schema_of(
        pat_id=TEXT,
        pat_enc_csn_id=INTEGER,
        recorded_time=TIME,
        adt_department_name=TEXT,
        flo_meas_id=INTEGER,
        flo_meas_name=TEXT,
        meas_value=TEXT,
        loaded_at=DATE,
    ),
    "bridge_enrollment": _BRIDGE_LIST,
    "bridge_snapshots": _BRIDGE_LIST,
    "providers": schema_of(
        prov_id=TEXT,
        prov_type=TEXT,
        prov_name=TEXT,
        sex=TEXT,
        active_status=TEXT,
        specialty_list=TEXT,
    ),
    "id_registry": schema_of(pat_id=TEXT, pat_mrn_id=INTEGER, registry=TEXT),
    "death_manifest": schema_of(
        line_no=INTEGER,
        pat_mrn_id=INTEGER,
        ndi_year_death_full=TEXT,
        ndi_month_death=TEXT,
        ndi_day_death=TEXT,
        ndi_exact_match=TEXT,
        ndi_prob_score=INTEGER,
        ndi_status_code=INTEGER,
    ),
    "clinic_visits": schema_of(
        pat_id=TEXT,
        pat_enc_csn_id=INTEGER,
        contact_date=TEXT,
        department_name=TEXT,
        hispanic_flag=INTEGER,
        african_american_flag=INTEGER,
        white_flag=INTEGER,
        other_flag=INTEGER,
    ),
    "visit_file_lines": schema_of(file_name=TEXT, line_no=INTEGER, line_text=TEXT),
}
