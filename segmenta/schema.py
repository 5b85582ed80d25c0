"""Column names of the case-report feed and of the derived tables."""

# Feed columns, in the order the feed delivers them.
FEED_COLUMNS = [
    "FECHA_ACTUALIZACION", "ID_REGISTRO", "ORIGEN", "SECTOR", "ENTIDAD_UM", "SEXO",
    "ENTIDAD_NAC", "ENTIDAD_RES", "MUNICIPIO_RES", "TIPO_PACIENTE", "FECHA_INGRESO",
    "FECHA_SINTOMAS", "FECHA_DEF", "INTUBADO", "NEUMONIA", "EDAD", "NACIONALIDAD",
    "EMBARAZO", "HABLA_LENGUA_INDIG", "INDIGENA", "DIABETES", "EPOC", "ASMA", "INMUSUPR",
    "HIPERTENSION", "OTRA_COM", "CARDIOVASCULAR", "OBESIDAD", "RENAL_CRONICA",
    "TABAQUISMO", "OTRO_CASO", "TOMA_MUESTRA_LAB", "RESULTADO_LAB",
    "CLASIFICACION_FINAL", "PAIS_ORIGEN", "UCI", "source_file", "loaded_at",
]

UPDATE_DATE = "FECHA_ACTUALIZACION"
LOADED_AT = "loaded_at"
SOURCE_FILE = "source_file"
RAW_ID = "ID_REGISTRO"
CASE_ID = "case_id"

# Nine comorbidity flags summed into score_comorbilidades (OTRA_COM is not one).
COMORBIDITY_FLAGS = [
    "DIABETES", "EPOC", "ASMA", "INMUSUPR", "HIPERTENSION", "CARDIOVASCULAR",
    "OBESIDAD", "RENAL_CRONICA", "TABAQUISMO",
]
# Three severity signs summed into score_gravedad.
SEVERITY_FLAGS = ["NEUMONIA", "INTUBADO", "UCI"]
FLAGS = COMORBIDITY_FLAGS + SEVERITY_FLAGS

ONSET, ADMISSION, DEATH = "FECHA_SINTOMAS", "FECHA_INGRESO", "FECHA_DEF"
AGE = "EDAD"
DELAY = "t_ingreso_desde_sintomas"
REPORTED_DELAY = "reported_delay"  # the same before implausible values are blanked
DEATH_FROM_ADMISSION = "t_def_desde_ingreso"
DEATH_FROM_ONSET = "t_def_desde_sintomas"
COMORBIDITY_SCORE = "score_comorbilidades"
SEVERITY_SCORE = "score_gravedad"

# Numeric clustering features, in model order.
FEATURES = [AGE, DELAY, COMORBIDITY_SCORE, SEVERITY_SCORE]
# Cleaned numeric attributes that are profiled and correlated.
NUMERIC_ATTRIBUTES = [AGE, DELAY, DEATH_FROM_ADMISSION, DEATH_FROM_ONSET,
                      COMORBIDITY_SCORE, SEVERITY_SCORE]

# Categorical clustering attributes and the catalog each one is recoded with.
CATEGORICALS = ["SEXO", "DIABETES", "HIPERTENSION", "OBESIDAD"]
CATEGORICAL_CATALOGS = {"SEXO": "SEXO", "DIABETES": "SI_NO",
                        "HIPERTENSION": "SI_NO", "OBESIDAD": "SI_NO"}

# What analyses of current cases read.
ANALYSIS_COLUMNS = ["ENTIDAD_RES", "MUNICIPIO_RES", "TIPO_PACIENTE", "SEXO", ONSET, ADMISSION, DEATH, AGE, *FLAGS]
# What a report says about its case. Where several rows of a case tie for the newest, the
# greatest content decides, in the feed's order, then the raw id and the source file.
CONTENT_COLUMNS = [c for c in FEED_COLUMNS if c not in (UPDATE_DATE, RAW_ID, SOURCE_FILE, LOADED_AT)]
TIE_ORDER = [*CONTENT_COLUMNS, RAW_ID, SOURCE_FILE]

# Plausibility bounds: ages kept, and onset-to-admission delays kept before clustering.
AGE_RANGE = (0, 120)
DELAY_RANGE = (-30, 400)

# Columns whose wanted names are looked up in uploaded case files.
WANTED_FILE_COLUMNS = [
    "ID_REGISTRO", "EDAD", "FECHA_SINTOMAS", "FECHA_INGRESO", "FECHA_DEF", "DIABETES",
    "EPOC", "ASMA", "INMUSUPR", "HIPERTENSION", "CARDIOVASCULAR", "OBESIDAD",
    "RENAL_CRONICA", "TABAQUISMO", "NEUMONIA", "INTUBADO", "UCI", "SEXO",
]

COHORT_ALL, COHORT_DEATHS = "A1", "A2"
