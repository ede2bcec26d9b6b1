"""Domain constants for the salary data: columns, units, skills, categories and defaults."""

SEED = 42
INR_PER_LPA = 100_000

SALARY = "salary_inr"
EXPERIENCE = "experience_years"
CATEGORICAL_COLUMNS = ("job_title", "location", "education_level")
PROFILE_FIELDS = ("job_title", EXPERIENCE, "education_level", "location")
FORM_COLUMNS = (*PROFILE_FIELDS, "skills")
REPORT_COLUMNS = (*FORM_COLUMNS, SALARY)

# Skills used as model features, in feature order, mapped to their flag column names.
SKILL_FLAGS = {
    "Python": "has_python",
    "Java": "has_java",
    "C++": "has_cpp",
    "JavaScript": "has_javascript",
    "Go": "has_go",
    "SQL": "has_sql",
    "Spark": "has_spark",
    "AWS": "has_aws",
    "Docker": "has_docker",
    "Kubernetes": "has_kubernetes",
    "PyTorch": "has_pytorch",
    "TensorFlow": "has_tensorflow",
    "React": "has_react",
    "System Design": "has_system_design",
    "Agile": "has_agile",
}
SKILLS = tuple(SKILL_FLAGS)

# Standard categories for each free-text column, in order of precedence, with the lowercase
# keywords that match them. A rules table can override these.
CATEGORY_KEYWORDS = {
    "job_title": {
        "Data Scientist": ("data scientist",),
        "Machine Learning Engineer": ("ml engineer", "machine learning", "ai engineer"),
        "AI Researcher": ("ai researcher",),
        "NLP Engineer": ("nlp",),
        "Computer Vision Engineer": ("cv engineer", "computer vision"),
        "Deep Learning Engineer": ("dl engineer", "deep learning"),
        "Frontend Developer": ("frontend",),
        "Backend Developer": ("backend",),
        "Full Stack Developer": ("fullstack", "full stack"),
        "DevOps Engineer": ("devops",),
        "Data Engineer": ("data engineer",),
        "QA Engineer": ("qa",),
        "Product Manager": ("product", "pm"),
    },
    "location": {
        "Bangalore": ("bangalore",),
        "Mumbai": ("mumbai",),
        "Delhi NCR": ("delhi",),
        "Noida": ("noida",),
        "Hyderabad": ("hyderabad",),
        "Pune": ("pune",),
        "Chennai": ("chennai",),
    },
    "education_level": {
        "Master's": ("master", "mtech", "m.tech", "ms", "m.s."),
        "PhD": ("phd", "doctor"),
    },
}

# Fallback category for values that are null or match no keyword.
DEFAULT_CATEGORIES = {
    "job_title": "Software Engineer",
    "location": "Bangalore",
    "education_level": "Bachelor's",
}

# Default value for reports with missing skills.
DEFAULT_SKILLS_TEXT = "Python, SQL"

# The job titles that count as AI and machine-learning roles.
AI_TITLES = (
    "Data Scientist",
    "Machine Learning Engineer",
    "AI Researcher",
    "NLP Engineer",
    "Computer Vision Engineer",
    "Deep Learning Engineer",
)
BASE_DEGREE = "Bachelor's"

# Job titles in the salary form's display order.
FORM_TITLES = (
    "Software Engineer",
    "Frontend Developer",
    "Backend Developer",
    "Full Stack Developer",
    "Data Scientist",
    "Machine Learning Engineer",
    "AI Researcher",
    "NLP Engineer",
    "Computer Vision Engineer",
    "Deep Learning Engineer",
    "DevOps Engineer",
    "Data Engineer",
    "QA Engineer",
    "Product Manager",
)

# Default field values for the salary form.
FORM_DEFAULTS = {
    "job_title": "Data Scientist",
    EXPERIENCE: 3.0,
    "education_level": "Bachelor's",
    "location": "Bangalore",
    "skills": ["Python", "SQL"],
}
MAX_FORM_YEARS = 20
FORM_YEARS_STEP = 0.5

# Serving clamps predictions to the floor and only recommends skills that exceed the minimum gain.
SALARY_FLOOR_INR = 300_000.0
MIN_GAIN_INR = 1_000.0
NUM_RECOMMENDED_SKILLS = 3
