"""Default labels, keywords and bands for normalizing survey answers.

Mappings are evaluated in order and the first match wins. Functions take these mappings as
arguments, so a deployment can override them.
"""

UNKNOWN = "Unknown"

# Exact-match synonyms for each gender; everything else maps to OTHER_GENDER.
GENDER_SYNONYMS = {
    "Male": ("male", "m", "man", "masculino"),
    "Female": ("female", "f", "woman", "femenino"),
}
OTHER_GENDER = "Other"
GENDERS = (*GENDER_SYNONYMS, OTHER_GENDER)

# Age bands and their inclusive upper bounds in whole years; the last band is unbounded.
AGE_BANDS = {
    "Under 18": 17,
    "18-25": 25,
    "26-35": 35,
    "36-45": 45,
    "46-55": 55,
    "56-65": 65,
    "65+": None,
}

# Keywords for each company-size band, matched as substrings.
COMPANY_SIZE_KEYWORDS = {
    "Micro (1-5)": ("1-5", "micro"),
    "Small (6-25)": ("6-25", "small"),
    "Medium (26-100)": ("26-100", "medium"),
    "Large (100-500)": ("100-500",),
    "Enterprise (500-1000)": ("500-1000",),
    "Corporate (1000+)": ("1000+", "1000-", "corporate"),
}

# Weekly-hours report bands and their inclusive upper bounds, plus the label for missing hours.
HOURS_BANDS = {
    "1. <=35h (Part-time)": 35,
    "2. 36-40h (Normal)": 40,
    "3. 41-45h (Extendido)": 45,
    "4. 46-50h (Sobre tiempo)": 50,
    "5. >50h (Exceso)": None,
}
NO_HOURS_BAND = "5. Sin datos"

# The same bands, labelled for the report that excludes unknown hours.
KNOWN_HOURS_BANDS = {
    "1. <=35h (Part-time)": 35,
    "2. 36-40h (Full-time normal)": 40,
    "3. 41-45h (Full-time más)": 45,
    "4. 46-50h (Sobre tiempo)": 50,
    "5. >50h (Exceso)": None,
}

# Exact-match labels for each stress score.
STRESS_LABELS = {
    1: ("lowest", "none", "no", "low"),
    3: ("medium", "moderate", "mid"),
    5: ("high", "highest", "extreme"),
}

# Keywords for each productivity score. "Very high" contains "high" and therefore scores 4.
PRODUCTIVITY_KEYWORDS = {
    1: ("very low", "poor", "1"),
    2: ("low", "2"),
    3: ("medium", "moderate", "average", "3"),
    4: ("high", "good", "4"),
    5: ("excellent", "5"),
}

# Keywords for each work-life balance score. "Very good" contains "good" and therefore scores 4.
BALANCE_KEYWORDS = {
    1: ("very poor", "very bad", "1"),
    2: ("poor", "bad", "2"),
    3: ("neutral", "average", "3"),
    4: ("good", "well", "4"),
    5: ("excellent", "5"),
}

# Mental-health support questions and the answers treated as affirmative.
SUPPORT_QUESTIONS = (
    "access_to_mental_health_resources",
    "benefits",
    "care_options",
    "wellness_program",
    "seek_help",
)
AFFIRMATIVE_ANSWERS = ("yes", "true", "1", "available", "offered")

# Seed rows for the support dimension: (id, support type, is available).
SUPPORT_KINDS = (
    (1, "Employee Assistance Program", True),
    (2, "Counseling Services", True),
    (3, "Mental Health Days", True),
    (4, "Wellness Workshops", True),
    (5, "No Support Available", False),
)
SUPPORTED_ID = 1
UNSUPPORTED_ID = 5
