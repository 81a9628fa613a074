"""Reference data for personal names: a small default gazetteer, titles, and surname suffixes and alphabets."""

import unicodedata

# Common given names by script and gender.
GIVEN_NAMES = {
    ("LATIN", "female"): (
        "Alice Amelia Barbara Camille Carmen Charlotte Claudia Elizabeth Emily Emma Fatima Francesca Gabriela Hannah "
        "Ingrid Isabel Jennifer Jessica Julia Katharina Laura Linda Lucia Margaret Maria Marie Mary Monika Olivia "
        "Patricia Priya Sabine Sarah Sofia Sophie Susan Ursula"
    ).split(),
    ("LATIN", "male"): (
        "Ahmed Alejandro Andreas Andrew Antonio Carlos Charles Christopher Daniel David François Friedrich Giovanni "
        "Jacques James Javier John Joseph José Juan Jürgen Klaus Louis Manuel Matthew Michael Miguel Mohammed Peter "
        "Philippe Pierre Richard Robert Stefan Thomas William Wolfgang"
    ).split(),
    (
        "CYRILLIC",
        "female",
    ): "Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "CYRILLIC",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Пётр Сергей".split(),
    (
        "GREEK",
        "female",
    ): "Αγγελική Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "GREEK",
        "male",
    ): "Αθανάσιος Βασίλειος Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Χρήστος".split(),
}

# Honorifics that precede a name, mapped to the gender they imply.
TITLES = {
    **dict.fromkeys(
        "mrs ms miss frau madame mme señora sra госпожа κυρία".split(), "female"
    ),
    **dict.fromkeys("mr sir herr monsieur señor sr господин κύριος".split(), "male"),
    **dict.fromkeys("dr prof professor".split()),
}

# Surname suffixes that mark gender or grammatical case. They are preserved when the stem is replaced.
SURNAME_ENDING = r"(?i)(?<=\p{L}{3})(?:(?:ов|ев|ёв|ин)(?:а|у|е|ой|ым)?|ск(?:ий|ая|ого|ой)|sk[ia]|ová|ος|ου|ης|η)$"

# Consonants and vowels used to generate surnames.
ALPHABETS = {
    "LATIN": ("bdfghklmnprstvw", "aeiou"),
    "CYRILLIC": ("бвгдзклмнпрстш", "аеиоу"),
    "GREEK": ("βγδζκλμνπρτφχ", "αειου"),
}


def get_script(character: str) -> str:
    return unicodedata.name(character, "UNKNOWN").split()[0]
