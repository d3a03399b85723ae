"""Hospital codes, labels and classification rules. All matching is case-sensitive."""

from wardmill.functions.rules import Rule, RuleSet

# Department names for the opioid treatment clinic and emergency care.
TREATMENT_CLINIC = "START"
EMERGENCY_DEPARTMENTS = ("EMERGENCY", "URGENT CARE CENTER MAIN")

# Appointment and order statuses.
COMPLETED = "Completed"
NO_SHOW = "No Show"
SCHEDULED = "Scheduled"
CANCELED = "Canceled"

# Anatomical Therapeutic Chemical (ATC) drug codes.
BUPRENORPHINE_CODES = ("N07BC01", "N07BC51")
NALOXONE_CODE = "V03AB15"

# Flowsheet measure IDs.
OPIOID_RISK = 25822
OPIOID_WITHDRAWAL = 907040
ALCOHOL_WITHDRAWAL = 398011

# ICD-10 code prefixes for opioid poisoning.
OPIOID_POISONING_CODES = ("T40.0", "T40.1", "T40.2", "T40.3", "T40.4", "T40.6")

# Valid bridge clinic contact statuses, split by whether the patient enrolled.
NOT_ENROLLED_STATUSES = (
    "Interested",
    "Declined",
    "Ineligible - did not meet full criteria",
)
ENROLLED_STATUSES = ("Enrolled", "Withdrawn", "Completed")
BRIDGE_STATUSES = NOT_ENROLLED_STATUSES + ENROLLED_STATUSES

# Encounter types with direct patient-clinician contact. Face-to-face includes telehealth.
TELEHEALTH_TYPES = ("TH-Phone", "TH-Video", "Telemedicine")
FACE_TO_FACE_TYPES = TELEHEALTH_TYPES + (
    "Initial consult",
    "Anti-coag visit",
    "Procedure visit",
    "Office Visit",
    "Routine Prenatal",
    "Initial Prenatal",
    "Postpartum Visit",
    "Walk-In",
    "Nurse Only",
    "Social Work",
    "Surgical Consult",
    "Clinical Support",
    "Pre-OP Evaluation",
    "Hospital Encounter",
    "Appointment",
    "SBIRT",
)

# Primary-care clinics, matched as substrings of department names. Reports abbreviate one of them.
CLINICS = (
    "diamond hill",
    "family health",
    "legacy health",
    "magnolia",
    "northeast",
    "northwest",
    "polytechnic",
    "south campus",
    "southeast",
    "stop six",
    "true worth",
    "orla m venn",
    "watauga",
)
CLINIC_LABELS = {"orla m venn": "orla venn"}
PARENT_CLINIC = RuleSet(
    tuple(
        Rule(CLINIC_LABELS.get(c, c), "department_name", contains=(c,)) for c in CLINICS
    )
)

# Map insurance products and payors to insurance classes.
INSURANCE_CLASS = RuleSet(
    (
        Rule(
            "commercial",
            "product_type_nm",
            equals=("COMMERCIAL", "NON-CONTRACTED COMMERCIAL"),
        ),
        Rule("medicare", "product_type_nm", equals=("MEDICARE", "MANAGED MEDICARE")),
        Rule("medicaid", "product_type_nm", equals=("MEDICAID", "MANAGED MEDICAID")),
        Rule(
            "hospital-based medical assistance", "product_type_nm", equals=("CHARITY",)
        ),
        Rule("grants", "product_type_nm", equals=("GRANTS",)),
        Rule("other", "product_type_nm", equals=("GOVERNMENT OTHER",)),
        Rule("liability", "product_type_nm", equals=("LIABILITY", "WORKER'S COMP")),
        Rule("inmate", "product_type_nm", equals=("COUNTY INMATE",)),
        Rule("inmate", "payor_name", contains=("jail", "inmate")),
        Rule("self-pay", "product_type_nm", contains=("self",)),
    ),
    default="unknown",
)

# Race and ethnicity of registry patients; "nh" is non-Hispanic.
RACE_AND_ETHNICITY = RuleSet(
    (
        Rule(
            "hispanic",
            "ethnic_group_nm",
            equals=("Hispanic, Latino or Spanish ethnicity",),
        ),
        Rule("nh black", "patient_race", contains=("black",)),
        Rule("nh other", "patient_race", starts_with=("asian",)),
        Rule("nh other", "patient_race", contains=("indian", "hawaiian", "other")),
        Rule("nh white", "patient_race", contains=("caucasian",)),
    ),
    default="unknown",
)

# Race and ethnicity in the primary-care visit file: the first flag set to 1 determines the label.
# Ethnicity has the lowest precedence here but the highest above; published counts depend on both.
RACE_FLAGS = {
    "white_flag": "NH White",
    "african_american_flag": "NH Black",
    "other_flag": "NH Other",
    "hispanic_flag": "Hispanic",
}

# Preferred language categories.
LANGUAGE = RuleSet(
    (
        Rule("english", "language_nm", equals=("English",)),
        Rule("spanish", "language_nm", equals=("Spanish",)),
        Rule(
            "american sign language",
            "language_nm",
            equals=("American Sign Language", "Deaf (none ASL)"),
        ),
        Rule("unknown", "language_nm", equals=("Unknown",), or_null=True),
    ),
    default="other",
)

# Marital status groups. Published counts rely on the "Windowed" typo; "Widowed" maps to unknown.
RELATIONSHIP = RuleSet(
    (
        Rule(
            "single",
            "marital_status_nm",
            equals=("Divorced", "Legally Separated", "Single", "Windowed"),
        ),
        Rule(
            "in a relationship",
            "marital_status_nm",
            equals=("Common Law", "Life Partner", "Married", "Significant Other"),
        ),
        Rule("other", "marital_status_nm", equals=("Other",)),
    ),
    default="unknown",
)

PATIENT_RULES = {
    "raceth": RACE_AND_ETHNICITY,
    "language_primary": LANGUAGE,
    "relationship_status": RELATIONSHIP,
}
ENCOUNTER_RULES = {"pcmh_parent": PARENT_CLINIC, "insurance_class": INSURANCE_CLASS}
