"""Fixed code lists the study's products depend on."""

# Regions of Mississippi by 5-character county code (state 28 + county).
DELTA_COUNTIES = ("28011", "28015", "28027", "28033", "28051", "28053", "28055", "28083",
                  "28107", "28119", "28125", "28133", "28135", "28137", "28143", "28149",
                  "28151", "28163")
GULF_COAST_COUNTIES = ("28045", "28047", "28059")
JACKSON_METRO_COUNTIES = ("28049", "28089", "28121")
PINE_BELT_COUNTIES = ("28035", "28073", "28067", "28111", "28031")
DEFAULT_REGION = "Other"

# Standard two-digit state codes by postal abbreviation (50 states, DC and
# the inhabited territories).
STATE_FIPS = {
    "AL": "01", "AK": "02", "AZ": "04", "AR": "05", "CA": "06", "CO": "08", "CT": "09",
    "DE": "10", "DC": "11", "FL": "12", "GA": "13", "HI": "15", "ID": "16", "IL": "17",
    "IN": "18", "IA": "19", "KS": "20", "KY": "21", "LA": "22", "ME": "23", "MD": "24",
    "MA": "25", "MI": "26", "MN": "27", "MS": "28", "MO": "29", "MT": "30", "NE": "31",
    "NV": "32", "NH": "33", "NJ": "34", "NM": "35", "NY": "36", "NC": "37", "ND": "38",
    "OH": "39", "OK": "40", "OR": "41", "PA": "42", "RI": "44", "SC": "45", "SD": "46",
    "TN": "47", "TX": "48", "UT": "49", "VT": "50", "VA": "51", "WA": "53", "WV": "54",
    "WI": "55", "WY": "56", "AS": "60", "GU": "66", "MP": "69", "PR": "72", "VI": "78",
}

# Survey variables of the tract headline table.
ACS_TOTAL_POPULATION = "B01001_001E"
ACS_PCT_UNINSURED = "S2701_C04_001E"
ACS_PCT_POVERTY = "S1701_C03_001E"
ACS_MEDIAN_INCOME = "B19013_001E"
ACS_WHITE_ALONE = "B02001_002E"
ACS_BLACK_ALONE = "B02001_003E"
ACS_HISPANIC = "B03002_012E"
# Female age-band cells summed into "women of reproductive age".
WOMEN_REPRODUCTIVE_CELLS = ("B01001_030E", "B01001_031E", "B01001_032E", "B01001_033E",
                            "B01001_034E", "B01001_035E")

# Survey measures of the measure dimension, with their units.
ACS_MEASURES = (
    ("B19013_001E", "dollars"), ("S2701_C04_001E", "percent"), ("S1701_C03_001E", "percent"),
    ("B02001_002E", "count"), ("B02001_003E", "count"), ("B03002_012E", "count"),
    ("B15003_022E", "count"), ("B28002_013E", "count"),
)

# Shortage designations that still count.
ACTIVE_SHORTAGE_STATUSES = ("Designated", "Proposed for Withdrawal")

# Words that mark the race-specific rows of the infant mortality file.
RACE_WORDS = ("Black", "White", "Hispanic")

# Years stamped on the single-release sources.
VULNERABILITY_YEAR = 2022
SURVEY_YEAR = 2023

# Health measures used by the products.
RISK_PRE_EXISTING = ("DIABETES", "BPHIGH", "OBESITY", "CSMOKING")
RISK_MENTAL = ("DEPRESSION", "MHLTH")
RISK_ACCESS = ("ACCESS2", "LACKTRPT")
TREND_MEASURES = ("DIABETES", "CSMOKING", "DEPRESSION", "OBESITY", "BPHIGH")
DOSE_MEASURES = ("DIABETES", "BPHIGH", "OBESITY", "CSMOKING", "DEPRESSION", "ACCESS2", "CHECKUP")
PIVOT_MEASURES = ("DIABETES", "BPHIGH", "OBESITY", "CSMOKING", "DEPRESSION", "MHLTH",
                  "ACCESS2", "CHECKUP")
SPEARMAN_MEASURES = ("DIABETES", "BPHIGH", "OBESITY", "DEPRESSION", "ACCESS2", "LACKTRPT",
                     "CHECKUP")
SPEARMAN_VULNERABILITY = ("rpl_themes", "rpl_theme1", "rpl_theme2", "rpl_theme3", "rpl_theme4",
                          "ep_uninsur")

# Readmission measures of the quintile pivot, with their output names.
HRRP_MEASURES = (("READM-30-AMI-HRRP", "ami"), ("READM-30-HF-HRRP", "hf"),
                 ("READM-30-PN-HRRP", "pn"), ("READM-30-COPD-HRRP", "copd"),
                 ("READM-30-HIP-KNEE-HRRP", "hipknee"), ("READM-30-CABG-HRRP", "cabg"))

# Drive-time bands: upper bound in miles (inclusive) and label.
DRIVE_BANDS = ((15, "0-15 min"), (30, "15-30 min"), (45, "30-45 min"), (60, "45-60 min"))
DRIVE_BAND_LAST = "60+ min"
CARE_DESERT_MILES = 30.0
DRIVE_SPEED_MPH = 45.0
