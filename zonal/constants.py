"""Domain constants of the two feeds."""

# The shot features, in the order every shot model stores them.
SHOT_FEATURES = ("shot_dist", "close_def_dist", "shot_clock")

# The location features of a ticket, in model order.
TICKET_FEATURES = ("street_code1", "street_code2", "street_code3")

# Accepted raw spellings of a black vehicle colour, compared exactly (no
# trimming or case folding; "BLACK" is deliberately absent).
BLACK_SPELLINGS = ("BK", "BLK", "BK/", "BK.", "BLK.", "BLAC", "Black", "BCK", "BC", "B LAC")

# The location whose ticket chance the ticket analysis scores.
PROBE_LOCATION = (34510, 10030, 34050)

# The player whose zones the single-player analyses fit by default.
DEFAULT_PLAYER = "tavik orsen"

# The four featured shooters of the best-zone report.
FEATURED_PLAYERS = ("tavik orsen", "milo brandquist", "jory falade", "quen dashari")

# Row order that decides the starting centroids of a fit.
SHOT_SEED_ORDER = ("game_id", "shot_number", "ingested_at")
SHOT_SEED_ORDER_ALL = ("game_id", "shot_number", "player_id", "ingested_at")
TICKET_SEED_ORDER = ("summons_number", "received_at")

# Fit rule: at most 40 passes, means rounded to 4 places, and a centroid has
# settled when every coordinate's squared change, rounded to 6 places, is at
# most 0.0009.
MAX_PASSES = 40
MEAN_PLACES = 4
SHIFT_PLACES = 6
SHIFT_TOLERANCE = 0.0009

# Saved models in the zone_centroid table.
SHOT_MODEL = "shots_default"
SHOT_MODEL_K6 = "shots_k6"
TICKET_MODEL = "tickets_default"
