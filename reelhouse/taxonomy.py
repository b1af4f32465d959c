"""Lookup values of the catalogue: genres, certificates, platforms and providers.

These are fixed vocabularies. Operators take them as parameters and default to the values here,
so a team can swap a taxonomy without touching the operators.
"""

from __future__ import annotations

# The 22 standard genre names that genre standardisation keeps as they are.
STANDARD_GENRES = (
    "Action", "Adventure", "Animation", "Biography", "Comedy", "Crime",
    "Documentary", "Drama", "Family", "Fantasy", "Film-Noir", "History",
    "Horror", "Music", "Musical", "Mystery", "Romance", "Sci-Fi",
    "Sport", "Thriller", "War", "Western",
)

# Sub-genre -> standard genre used when repairing scraped genres (78 entries).
# "Sports Documentary" maps to "Sport" in this preset.
REPAIR_SUBGENRES = {
    "Action Epic": "Action", "Gun Fu": "Action", "Martial Arts": "Action",
    "Samurai": "Action", "Sword & Sorcery": "Action", "Superhero": "Action",
    "Adventure Epic": "Adventure", "Globetrotting Adventure": "Adventure",
    "Mountain Adventure": "Adventure", "Desert Adventure": "Adventure",
    "Quest": "Adventure", "Teen Adventure": "Adventure", "Urban Adventure": "Adventure",
    "Hand-Drawn Animation": "Animation", "Adult Animation": "Animation",
    "Anime": "Animation", "Shōnen": "Animation",
    "Docudrama": "Biography",
    "Docuseries": "Documentary", "Nature Documentary": "Documentary",
    "History Documentary": "Documentary",
    "Science & Technology Documentary": "Documentary",
    "Military Documentary": "Documentary", "Basketball": "Documentary",
    "Dark Comedy": "Comedy", "Buddy Comedy": "Comedy", "Parody": "Comedy",
    "Satire": "Comedy", "Sitcom": "Comedy",
    "Gangster": "Crime", "Cop Drama": "Crime", "Drug Crime": "Crime",
    "Hard-boiled Detective": "Crime", "Heist": "Crime",
    "Police Procedural": "Crime", "True Crime": "Crime", "Whodunnit": "Mystery",
    "Serial Killer": "Thriller",
    "Legal Drama": "Drama", "Medical Drama": "Drama", "Psychological Drama": "Drama",
    "Period Drama": "Drama", "Workplace Drama": "Drama", "Political Drama": "Drama",
    "Prison Drama": "Drama", "Coming-of-Age": "Drama",
    "Epic": "Drama", "Romantic Epic": "Romance", "Historical Epic": "History",
    "Dark Fantasy": "Fantasy", "Fantasy Epic": "Fantasy",
    "Supernatural Fantasy": "Fantasy", "Teen Fantasy": "Fantasy",
    "Psychological Horror": "Horror", "Supernatural Horror": "Horror",
    "Folk Horror": "Horror", "Body Horror": "Horror", "Slasher": "Horror",
    "Tragic Romance": "Romance", "Feel-Good Romance": "Romance",
    "Holiday Romance": "Romance",
    "Sci-Fi Epic": "Sci-Fi", "Space Sci-Fi": "Sci-Fi",
    "Dystopian Sci-Fi": "Sci-Fi", "Cyberpunk": "Sci-Fi",
    "Artificial Intelligence": "Sci-Fi", "Time Travel": "Sci-Fi", "Steampunk": "Sci-Fi",
    "Psychological Thriller": "Thriller", "Suspense Mystery": "Thriller",
    "Disaster": "Thriller",
    "War Epic": "War", "Spaghetti Western": "Western", "Western Epic": "Western",
    "Holiday Family": "Family", "Animal Adventure": "Family",
    "Sports Documentary": "Sport",
    "Musical": "Music",
}

# Sub-genre -> standard genre used when importing third-party catalogues (62 entries).
# "Sports Documentary" maps to "Documentary" in this preset.
IMPORT_SUBGENRES = {
    "Action Epic": "Action", "Gun Fu": "Action", "Martial Arts": "Action",
    "Superhero": "Action", "Sword & Sorcery": "Action", "Samurai": "Action",
    "Adventure Epic": "Adventure", "Quest": "Adventure", "Urban Adventure": "Adventure",
    "Hand-Drawn Animation": "Animation", "Adult Animation": "Animation", "Anime": "Animation",
    "Docudrama": "Biography", "True Crime": "Crime",
    "Docuseries": "Documentary", "Nature Documentary": "Documentary",
    "History Documentary": "Documentary", "Sports Documentary": "Documentary",
    "Science & Technology Documentary": "Documentary", "Military Documentary": "Documentary",
    "Dark Comedy": "Comedy", "Parody": "Comedy", "Satire": "Comedy", "Sitcom": "Comedy",
    "Gangster": "Crime", "Cop Drama": "Crime", "Drug Crime": "Crime",
    "Police Procedural": "Crime", "Whodunnit": "Mystery", "Serial Killer": "Thriller",
    "Legal Drama": "Drama", "Medical Drama": "Drama", "Psychological Drama": "Drama",
    "Period Drama": "Drama", "Prison Drama": "Drama", "Coming-of-Age": "Drama",
    "Epic": "Drama", "Historical Epic": "History", "Romantic Epic": "Romance",
    "Dark Fantasy": "Fantasy", "Fantasy Epic": "Fantasy", "Supernatural Fantasy": "Fantasy",
    "Psychological Horror": "Horror", "Supernatural Horror": "Horror", "Body Horror": "Horror",
    "Tragic Romance": "Romance", "Feel-Good Romance": "Romance",
    "Sci-Fi Epic": "Sci-Fi", "Space Sci-Fi": "Sci-Fi", "Dystopian Sci-Fi": "Sci-Fi",
    "Cyberpunk": "Sci-Fi", "Time Travel": "Sci-Fi", "Artificial Intelligence": "Sci-Fi",
    "Psychological Thriller": "Thriller", "Disaster": "Thriller",
    "War Epic": "War", "Spaghetti Western": "Western", "Western Epic": "Western",
    "Holiday Family": "Family", "Animal Adventure": "Family",
    "Musical": "Music", "Basketball": "Documentary",
}

# Genre names accepted from title pages, matched ignoring case (27 names).
PAGE_GENRES = (
    "Action", "Adventure", "Animation", "Biography", "Comedy", "Crime",
    "Documentary", "Drama", "Family", "Fantasy", "Film-Noir", "History",
    "Horror", "Music", "Musical", "Mystery", "News", "Reality-TV",
    "Romance", "Sci-Fi", "Short", "Sport", "Talk-Show", "Thriller",
    "War", "Western", "Game-Show",
)

# Certificate spellings (after trim and upper-case) that map to another label.
CERTIFICATE_ALIASES = {
    "U/A": "UA",
    "NOT RATED": "Unrated", "NR": "Unrated", "UNRATED": "Unrated",
}

# Certificate labels recognised in the inline list of a title page.
PAGE_CERTIFICATES = (
    "G", "PG", "PG-13", "R", "NC-17", "U", "UA", "A",
    "U/A", "TV-MA", "TV-14", "TV-PG", "TV-G", "Not Rated",
)

# Platform names kept as their own group; every other provider is grouped as "Other".
PLATFORM_GROUPS = (
    "Netflix", "Amazon Prime Video", "Disney+ Hotstar",
    "Apple TV+", "Hotstar", "Not Available",
)

# Watch-provider id -> platform name.
PROVIDER_NAMES = {
    8: "Netflix",
    119: "Amazon Prime Video",
    122: "Hotstar",
    337: "Disney+ Hotstar",
    350: "Apple TV+",
    283: "Crunchyroll",
    531: "Paramount+",
    1773: "JioCinema",
    232: "ZEE5",
    315: "SonyLIV",
    11: "MUBI",
    384: "HBO Max",
    386: "Peacock",
}

# Monetization kinds in order of preference when one platform is offered several ways.
MONETIZATION_ORDER = ("flatrate", "free", "ads", "rent", "buy")

# Regions consulted for offers, in order of preference.
OFFER_REGIONS = ("IN", "US")

# File-name keyword -> platform, checked in this order on the lower-cased file name.
FILE_PLATFORM_KEYWORDS = (
    ("netflix", "Netflix"),
    ("prime", "Amazon Prime Video"),
    ("amazon", "Amazon Prime Video"),
    ("disney", "Disney+ Hotstar"),
    ("hotstar", "Disney+ Hotstar"),
    ("apple", "Apple TV+"),
    ("hulu", "Hulu"),
    ("hbo", "HBO Max"),
    ("peacock", "Peacock"),
    ("paramount", "Paramount+"),
)

NOT_AVAILABLE = "Not Available"
UNKNOWN = "Unknown"
