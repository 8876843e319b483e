"""Word lists and suffixes used to detect person names and infer their gender."""

# Common given names by script and gender. Surrogates are drawn from these lists first.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """
        Alice Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth Emily Emma Hannah Isabel
        Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Maria María Marie Mary Monika
        Nathalie Olivia Patricia Sabine Sarah Sofia Sophie Susan Ursula
    """.split(),
    (
        "Latin",
        "male",
    ): """
        Andreas Antonio Bob Carlos Charles Daniel David François George Hans Jacques James Javier
        John José Joseph Juan Jürgen Klaus Louis Luis Manuel Matthew Michael Miguel Nicolas Paul
        Pedro Peter Philippe Pierre Richard Robert Stefan Thomas William
    """.split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Дарья Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Алексей Андрей Борис Дмитрий Иван Михаил Николай Павел Сергей".split(),
    (
        "Greek",
        "female",
    ): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Βασίλειος Γεώργιος Δημήτριος Ιωάννης Νικόλαος Πέτρος Χρήστος".split(),
}

# Suffixes that indicate a female given name, and suffixes appended to synthetic given names.
FEMALE_SUFFIXES = tuple("a ie ine elle ette ise yn eth rid een ko а я α ά η ή".split())
SYNTHETIC_NAME_SUFFIXES = {
    ("Latin", "female"): "a",
    ("Latin", "male"): "us",
    ("Cyrillic", "female"): "а",
    ("Cyrillic", "male"): "ий",
    ("Greek", "female"): "α",
    ("Greek", "male"): "ος",
}

# Titles that precede a name, mapped to the gender they imply (None if gender-neutral).
TITLES = {
    **dict.fromkeys(
        "Mrs Ms Miss Frau Madame Mme Mlle Señora Sra Srta".split(), "female"
    ),
    **dict.fromkeys("Госпожа Κυρία".split(), "female"),
    **dict.fromkeys(
        "Mr Sir Herr Herrn Monsieur Señor Sr Господин Κύριος".split(), "male"
    ),
    **dict.fromkeys("Dr Prof Professor Senator".split()),
}

# Lowercase particles that begin a surname.
PARTICLES = "da,de,de la,del,della,di,du,ten,ter,van,van den,van der,von,von der".split(
    ","
)

# Honorifics that follow a Chinese or Japanese name.
HONORIFICS = "先生 女士 小姐 さん".split()

# Gender-inflected surname suffixes, longest first. Surrogates preserve them.
INFLECTED_SURNAME_SUFFIXES = (
    "ская ский ова ева ина ová ska ski ов ев ин ος ου ης".split()
)

# Other suffixes that are much more common in surnames than in ordinary words.
COMMON_SURNAME_SUFFIXES = (
    "son sen man mann berg stein quist dt ez ov ova enko escu ić wicz etti oğlu".split()
)

# Context words that often appear immediately before or after a person's name.
WORDS_BEFORE_PERSON = """
    dear hello hi thanks regards sincerely signed name named author contact met told asked thanked
    married says said liebe lieber traf sagte cher chère selon estimado estimada según dijo
""".split()
WORDS_AFTER_PERSON = """
    said says met wrote writes told asked replied died born who whose sagte sagt schrieb traf dit
    écrit né née dijo dice escribió nació сказал сказала
""".split()

# Context words that often precede the name of a location or other non-person entity.
WORDS_BEFORE_NON_PERSON = """
    the a an in at near into der die das im nach le la les à el los las en st saint san santa
""".split()

# Words indicating that a span names a location, an organisation or a work.
NON_PERSON_WORDS = """
    inc ltd corp company group gmbh bank foundation institute university college school hospital
    museum church council department ministry court party club union association society airlines
    street avenue road square park bridge river lake mount island bay valley city county republic
    kingdom states new north south east west united national international hotel airport station
    license licence version edition software system systems services act award cup times news press
    policy rights saint san santa
""".split()

# Stop words that are often capitalised next to a name but are not part of it.
COMMON_WORDS = """
    the an and or but if when while after before then so as of on in at by for from to with is are
    was it he she we they this that these our my his her yes no please however today yesterday
    monday tuesday wednesday thursday friday saturday sunday der die das ein eine und mit le la les
    un une et el los las una
""".split()
