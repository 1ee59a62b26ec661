"""Labels, bands and targets for the hospital data, shared by cleaning, validation and reporting."""

# Allowed values for admissions.
GENDERS = ("Male", "Female", "Other")
BLOOD_TYPES = ("A+", "A-", "B+", "B-", "AB+", "AB-", "O+", "O-")
CONDITIONS = ("Arthritis", "Asthma", "Cancer", "Diabetes", "Hypertension", "Obesity")
ADMISSION_TYPES = ("Elective", "Urgent", "Emergency")
TEST_RESULTS = ("Normal", "Abnormal", "Inconclusive")

# Allowed values for emergency visits. Urgency levels are ordered from most to least urgent.
URGENCY_LEVELS = ("Critical", "High", "Medium", "Low")
SEASONS = ("Spring", "Summer", "Fall", "Winter")
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
TIMES_OF_DAY = ("Morning", "Afternoon", "Evening", "Night")
VISIT_REGIONS = ("Urban", "Rural")
OUTCOMES = ("Discharged", "Admitted", "Left Without Being Seen")

# Allowed values for published procedure wait times. Reporting levels are in order of preference.
REPORTING_LEVELS = ("Provincial", "Regional", "National")
METRICS = ("50th Percentile", "90th Percentile", "Volume", "% Meeting Benchmark")
UNITS = ("Days", "Number of cases", "Percent")
MEDIAN_METRIC = "50th Percentile"
JOINT_REPLACEMENTS = ("Hip Replacement", "Knee Replacement")
COUNTRY = "Canada"

# Band labels mapped to their inclusive integer lower bounds.
AGE_GROUPS = {"0-17": 0, "18-34": 18, "35-54": 35, "55-74": 55, "75+": 75}
WAIT_CATEGORIES = {
    "Fast (<=30 min)": 0,
    "Moderate (31-120 min)": 31,
    "Slow (121-240 min)": 121,
    "Critical (>240 min)": 241,
}

# Triage benchmark: maximum minutes to see a doctor, by urgency level.
TRIAGE_BENCHMARK_MINUTES = {"Critical": 0, "High": 15, "Medium": 30, "Low": 60}

# National target for hip and knee replacement waits.
JOINT_REPLACEMENT_TARGET_DAYS = 182

# An admission within this many days of discharge counts as a readmission.
READMISSION_DAYS = 30
