"""Default gazetteers for the PII labelers, covering English, German, French and Spanish."""

from dataclasses import dataclass


def _words(text: str) -> frozenset[str]:
    return frozenset(text.split())


def _parse_phrases(text: str) -> frozenset[str]:
    return frozenset(phrase.strip() for phrase in text.split(","))


@dataclass(frozen=True)
class Gazetteers:
    """Lowercase word lists. The defaults are small; pass larger ones for your corpus languages."""

    given_names: frozenset[str] = _words("""
        ahmed alice ana andreas anna anne antonio barbara carlos carmen charles claire daniel david
        elena elizabeth emily emma françois hans isabel jacques james jane javier jean jennifer john
        jose josé joseph juan julia karen klaus laura linda lucía luis manuel maria maría marie mark
        mary michael michel nathalie nicolas patricia paul peter petra pierre priya richard robert
        sabine sarah sophie stefan susan thomas ursula wei william wolfgang
        """)
    surnames: frozenset[str] = _words("""
        anderson becker bernard brown chen davis dubois durand fernández fischer garcia garcía gómez
        gonzález hoffmann jackson johnson jones khan kim laurent lee leroy lopez lópez martin
        martínez meyer miller moore moreau müller nguyen patel pérez petit rodríguez sánchez schmidt
        schneider schulz singh smith taylor wagner wang weber williams wilson
        """)
    mail_providers: frozenset[str] = _words(
        "aol gmail gmx hotmail icloud mail orange outlook proton protonmail web yahoo yandex"
    )
    role_mailboxes: frozenset[str] = _words(
        "abuse admin contact help info noreply no-reply office postmaster sales support webmaster"
    )
    street_types: frozenset[str] = _words(
        "ave avenida avenue blvd boulevard calle court drive lane place rd road rue st street way"
    )
    bank_countries: frozenset[str] = _words(
        "at be ch de dk es fi fr gb ie it lu nl no pl pt se"
    )

    # Words that rule out a pair of capitalised words as a person's name.
    not_names: frozenset[str] = _words("""
        a and bank city company corporation das de dear der die dr el et for general group in inc la
        las le les licence license los ltd mr mrs ms national new north of public san south states
        street the this to und united university version
        """)

    # Phrases of up to three words that directly precede a person's name.
    introductions: frozenset[str] = _parse_phrases("""
        appelle, attn, dear, dr, frau, herr, ich heiße, madame, me llamo, mein name ist, miss, mme,
        monsieur, mr, mrs, ms, my name is, prof, regards, señor, señora, signed by, sincerely, sra,
        written by
        """)

    # Context words before a span that suggest it is PII (personal) or is not (impersonal).
    personal_cues: frozenset[str] = _words("""
        account address adresse born call card carte client contact correo customer dear dr email
        fax frau herr iban ip karte lives madame mail mastercard mobile monsieur mr mrs ms name nom
        nombre patient phone prof señor señora signed ssn tarjeta tel telefon teléfono téléphone
        visa
        """)
    impersonal_cues: frozenset[str] = _words("""
        article build chapter figure firmware invoice isbn item model order part product release
        section serial sku table ticket timestamp tracking version
        """)
