"""Reference data for the international numbering plans supported by phone number cleaning."""

from __future__ import annotations

from typing import NamedTuple


class NationalPlan(NamedTuple):
    calling_code: str
    # Dialing prefixes for domestic and outbound international calls, respectively.
    trunk_prefix: str
    exit_prefix: str
    # Validates a national number's length and leading digits, not whether its range is in service.
    pattern: str
    # Country names and aliases used in addresses, lowercased and with dots removed.
    names: tuple[str, ...]


NATIONAL_PLANS = tuple(
    NationalPlan(code, trunk, exit_prefix, pattern, tuple(names.split(", ")))
    for code, trunk, exit_prefix, pattern, names in [
        (
            "1",
            "1",
            "011",
            r"[2-9](?!11)[0-8]\d[2-9]\d{6}",
            "united states, usa, us, canada",
        ),
        ("7", "8", "810", r"[346-9]\d{9}", "russia, kazakhstan"),
        ("20", "0", "00", r"1\d{8,9}|[2-9]\d{7,8}", "egypt"),
        ("27", "0", "00", r"[1-8]\d{8}", "south africa"),
        ("30", "", "00", r"[25-9]\d{9}", "greece"),
        ("31", "0", "00", r"[1-9]\d{8}", "netherlands"),
        ("32", "0", "00", r"4\d{8}|[1-9]\d{7}", "belgium"),
        ("33", "0", "00", r"[1-9]\d{8}", "france"),
        ("34", "", "00", r"[5-9]\d{8}", "spain, españa"),
        ("36", "06", "00", r"[1-9]\d{7,8}", "hungary"),
        ("39", "", "00", r"0\d{5,10}|3\d{8,9}|8\d{5,8}", "italy, italia"),
        ("40", "0", "00", r"[237-9]\d{8}", "romania"),
        ("41", "0", "00", r"[2-9]\d{8}", "switzerland"),
        ("43", "0", "00", r"[1-9]\d{3,12}", "austria"),
        (
            "44",
            "0",
            "00",
            r"[1-357-9]\d{9}|[18]\d{8}",
            "united kingdom, uk, great britain",
        ),
        ("45", "", "00", r"[2-9]\d{7}", "denmark"),
        ("46", "0", "00", r"[1-9]\d{6,9}", "sweden"),
        ("47", "", "00", r"[2-9]\d{7}", "norway"),
        ("48", "", "00", r"[1-9]\d{8}", "poland"),
        ("49", "0", "00", r"[1-9]\d{5,12}", "germany, deutschland"),
        ("51", "0", "00", r"9\d{8}|[14-8]\d{7}", "peru"),
        ("52", "", "00", r"[2-9]\d{9}", "mexico, méxico"),
        ("54", "0", "00", r"9?[1-38]\d{9}", "argentina"),
        ("55", "0", "00", r"[1-9]{2}(?:9\d{8}|[2-5]\d{7})", "brazil, brasil"),
        ("56", "", "00", r"[2-9]\d{8}", "chile"),
        ("57", "", "00", r"(?:3\d|60)\d{8}", "colombia"),
        ("60", "0", "00", r"1\d{8,9}|[3-9]\d{7,8}", "malaysia"),
        ("61", "0", "0011", r"[2-478]\d{8}|1[38]00\d{6}", "australia"),
        ("62", "0", "001", r"[2-9]\d{7,11}", "indonesia"),
        ("63", "0", "00", r"[89]\d{9}|[2-8]\d{8}", "philippines"),
        ("64", "0", "00", r"[28]\d{7,9}|[34679]\d{7}", "new zealand"),
        ("65", "", "001", r"[3689]\d{7}", "singapore"),
        ("66", "0", "001", r"[689]\d{8}|[2-57]\d{7}", "thailand"),
        ("81", "0", "010", r"[5-9]0\d{8}|[1-9]\d{8}", "japan"),
        ("82", "0", "001", r"[1-7]\d{7,9}", "south korea"),
        ("84", "0", "00", r"2\d{9}|[35789]\d{8}", "vietnam"),
        ("86", "0", "00", r"1[3-9]\d{9}|(?:10|2\d)\d{8}|[3-9]\d{9,10}", "china"),
        ("90", "0", "00", r"[2-58]\d{9}", "türkiye, turkey"),
        ("91", "0", "00", r"[1-9]\d{9}", "india"),
        ("92", "0", "00", r"[2-9]\d{8,9}", "pakistan"),
        ("212", "0", "00", r"[5-8]\d{8}", "morocco"),
        ("225", "", "00", r"[02]\d{9}", "côte d'ivoire, ivory coast"),
        ("234", "0", "009", r"[27-9]\d{9}", "nigeria"),
        ("254", "0", "000", r"[17]\d{8}|[2-6]\d{6,8}", "kenya"),
        ("351", "", "00", r"[236-9]\d{8}", "portugal"),
        ("353", "0", "00", r"[124-9]\d{6,9}", "ireland"),
        ("358", "0", "00", r"[1-9]\d{4,11}", "finland"),
        ("380", "0", "00", r"[3-9]\d{8}", "ukraine"),
        ("420", "", "00", r"[2-9]\d{8}", "czechia, czech republic"),
        ("852", "", "001", r"[2-9]\d{7}", "hong kong"),
        ("880", "0", "00", r"1\d{9}|[2-9]\d{5,9}", "bangladesh"),
        ("966", "0", "00", r"[15]\d{8}", "saudi arabia"),
        ("971", "0", "00", r"5\d{8}|[2-4679]\d{7}", "united arab emirates, uae"),
        ("972", "0", "00", r"[57]\d{8}|[2-489]\d{7}", "israel"),
    ]
)

# Additional calling codes, grouped by national number length. These numbers never start with 0,
# which is the trunk prefix in each of these countries that uses one.
_CODES_BY_LENGTH = {
    "5": "290 500 682",
    "6": "298 299 376 508 681 687",
    "6,7": "597",
    "7": "220 238 239 248 269 291 297 354 423 501 592 673 674 679 680 691 692 960",
    "7,8": "230 267 372 507 599 670 675 961 975",
    "7,9": "231 252 263 265 359 967",
    "7,10": "95",
    "8": """53 216 222 223 226 227 228 232 235 236 253 257 266 268 350 356 357 370 371 373 374
            382 386 389 502 503 504 505 506 509 591 598 689 800 853 965 968 973 974 976 993""",
    "8,9": "213 258 264 355 377 381 383 385 387 593 595 855 886 962 963 970",
    "8,10": "856 964 977",
    "9": """93 94 211 218 221 224 233 237 240 243 244 249 250 251 255 256 260 261 262 375 421 590
            594 596 992 994 995 996 998""",
    "10": "58 98",
}
LENGTH_PLANS = {
    code: rf"(?!0)\d{{{length}}}"
    for length, codes in _CODES_BY_LENGTH.items()
    for code in codes.split()
}

# Ranges of calling codes assigned under ITU-T E.164.
_ASSIGNED_RANGES = """
    1 7 20 27 30-34 36 39-41 43-49 51-58 60-66 81-82 84 86 90-95 98
    211-213 216 218 220-258 260-269 290-291 297-299 350-359 370-378 380-383 385-387 389
    420-421 423 500-509 590-599 670 672-683 685-692
    800 808 850 852-853 855-856 870 880-883 886 888 960-968 970-977 979 992-996 998
"""
ASSIGNED_CODES = tuple(
    str(code)
    for start, _, end in (entry.partition("-") for entry in _ASSIGNED_RANGES.split())
    for code in range(int(start), int(end or start) + 1)
)

# Fallback for calling codes with no plan above. Matches are plausible but cannot be verified.
ANY_NATIONAL_NUMBER = r"\d{4,12}"
