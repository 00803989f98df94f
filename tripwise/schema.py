"""Table names, keys, references and the strict schema's rules.

The strict schema is the one the operational database declares: which
columns are required, how long text may be, and which columns point at
which parent tables.  The data-quality operators check these rules.
"""

from __future__ import annotations

OPERATIONAL_TABLES = [
    "users", "user_preferences", "destinations", "hotels", "tours",
    "bookings", "hotel_bookings", "tour_bookings", "reviews", "user_interactions",
]
FEED_TABLES = ["places", "place_details"]
ALL_TABLES = OPERATIONAL_TABLES + FEED_TABLES

# The five tables that record activity; the rest are catalog and user tables.
ACTIVITY_TABLES = ["bookings", "hotel_bookings", "tour_bookings", "reviews", "user_interactions"]

# Primary key (first column) of every table.
KEYS = {
    "users": "user_id", "user_preferences": "preference_id", "destinations": "destination_id",
    "hotels": "hotel_id", "tours": "tour_id", "bookings": "booking_id",
    "hotel_bookings": "hotel_booking_id", "tour_bookings": "tour_booking_id",
    "reviews": "review_id", "user_interactions": "interaction_id",
    "places": "xid", "place_details": "xid",
}

# Plain foreign keys: (child table, column, parent table, parent key).
FOREIGN_KEYS = [
    ("user_preferences", "user_id", "users", "user_id"),
    ("bookings", "user_id", "users", "user_id"),
    ("reviews", "user_id", "users", "user_id"),
    ("user_interactions", "user_id", "users", "user_id"),
    ("hotels", "destination_id", "destinations", "destination_id"),
    ("tours", "destination_id", "destinations", "destination_id"),
    ("hotel_bookings", "booking_id", "bookings", "booking_id"),
    ("tour_bookings", "booking_id", "bookings", "booking_id"),
    ("hotel_bookings", "hotel_id", "hotels", "hotel_id"),
    ("tour_bookings", "tour_id", "tours", "tour_id"),
]

# Typed references: (entity_type, entity_id) points at one of these tables.
TYPED_REFERENCE_TABLES = ["reviews", "user_interactions"]
ENTITY_PARENTS = {"hotel": ("hotels", "hotel_id"), "tour": ("tours", "tour_id"),
                  "destination": ("destinations", "destination_id")}

# Columns the strict schema declares NOT NULL; the line tables include their keys.
REQUIRED = {
    "users": ["first_name", "last_name", "email", "date_of_birth", "signup_date"],
    "user_preferences": ["user_id"],
    "destinations": ["name", "country", "latitude", "longitude"],
    "hotels": ["name", "destination_id", "star_rating", "price_category", "has_pool", "has_spa",
               "has_restaurant", "rooms_available"],
    "tours": ["name", "destination_id", "duration_hours", "price"],
    "bookings": ["user_id", "booking_date", "total_cost", "payment_status", "booking_status"],
    "hotel_bookings": ["hotel_booking_id", "booking_id", "hotel_id", "check_in_date", "check_out_date", "room_type",
                       "number_of_guests", "rate_per_night"],
    "tour_bookings": ["tour_booking_id", "booking_id", "tour_id", "tour_date", "number_of_participants"],
    "reviews": ["user_id", "entity_type", "entity_id", "rating", "review_date"],
    "user_interactions": ["user_id", "interaction_type", "entity_type", "entity_id", "timestamp"],
}

# Declared text lengths of the strict schema, in characters.
MAX_LENGTHS = {
    "users": {"first_name": 50, "last_name": 50, "email": 100, "preferred_language": 30,
              "country_of_residence": 50, "loyalty_tier": 20},
    "destinations": {"name": 100, "country": 50, "region": 50, "climate_type": 30,
                     "best_season_to_visit": 30, "image_url": 255},
    "hotels": {"name": 100, "price_category": 20, "address": 200},
    "tours": {"name": 100, "category": 30, "difficulty_level": 20},
    "bookings": {"payment_status": 20, "booking_status": 20, "booking_channel": 20},
    "hotel_bookings": {"room_type": 30},
    "user_preferences": {"preferred_budget_category": 20, "travel_style": 30},
    "reviews": {"entity_type": 30},
    "user_interactions": {"interaction_type": 30, "entity_type": 30, "session_id": 100},
}

# Load order: a table's parents always come earlier.
LOAD_ORDER = [
    ["users", "destinations"],
    ["user_preferences", "hotels", "tours", "bookings"],
    ["hotel_bookings", "tour_bookings", "reviews", "user_interactions"],
]

# Place kinds that denote lodging in the place feed (spelling as the feed uses it).
LODGING_KINDS = ["accomodations", "hotels", "other_hotels", "apartments", "hostels", "resorts"]

# DDL of the ten operational tables, used to read CSV and JDBC sources by name.
DDL = {
    "users": "user_id bigint, first_name string, last_name string, email string, "
             "date_of_birth date, signup_date date, preferred_language string, "
             "country_of_residence string, loyalty_tier string",
    "user_preferences": "preference_id bigint, user_id bigint, preferred_hotel_stars int, "
                        "preferred_budget_category string, preferred_activities string, "
                        "preferred_climates string, travel_style string, maximum_flight_duration int",
    "destinations": "destination_id bigint, name string, country string, region string, city string, "
                    "latitude double, longitude double, popularity_score double, average_rating double, "
                    "climate_type string, best_season_to_visit string, description string, "
                    "place_type string, image_url string",
    "hotels": "hotel_id bigint, name string, destination_id bigint, star_rating int, "
              "price_category string, has_pool boolean, has_spa boolean, has_restaurant boolean, "
              "rooms_available int, average_rating double, address string, latitude double, "
              "longitude double, image_url string",
    "tours": "tour_id bigint, name string, destination_id bigint, duration_hours double, "
             "price decimal(10,2), category string, group_size_limit int, difficulty_level string, "
             "average_rating double, description string, availability_schedule string",
    "bookings": "booking_id bigint, user_id bigint, booking_date date, total_cost decimal(10,2), "
                "payment_status string, booking_status string, booking_channel string",
    "hotel_bookings": "hotel_booking_id bigint, booking_id bigint, hotel_id bigint, check_in_date date, "
                      "check_out_date date, room_type string, number_of_guests int, "
                      "special_requests string, rate_per_night decimal(10,2)",
    "tour_bookings": "tour_booking_id bigint, booking_id bigint, tour_id bigint, tour_date date, "
                     "number_of_participants int, special_requirements string",
    "reviews": "review_id bigint, user_id bigint, entity_type string, entity_id bigint, rating int, "
               "comment string, review_date date, helpful_votes int",
    "user_interactions": "interaction_id bigint, user_id bigint, interaction_type string, "
                         "entity_type string, entity_id bigint, timestamp timestamp_ntz, "
                         "interaction_details string, session_id string",
}
