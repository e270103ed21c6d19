"""Synthetic notes in which each word of a person's name is labelled with braces."""

LABELLED_NOTES = [
    "{JOHN} {SMITH} called",
    "spoke with {maria} {lopez}",
    "{Anna} {Berg} asked for a copy",
    "Hemolyzed specimen. Rerun on NovaSeq with Illumina kit",
    "Necrosis noted; Ki67 high",
    "Discussed with {Priya} {Raghunathan} on Monday; repeat extraction agreed",
    "{tomasz} {wrobel} phoned about the delay",
    "Report faxed to {Okafor} yesterday",
    "signed by {L.} {Fontaine}",
    "Reviewed by {OYELARAN} {ADEBAYO}, adequate cellularity",
    "Block returned by {Hendrik} {van} {der} {Meulen}",
    "husband {Yusuf} wants the result by post",
    "cc {mei-ling} {zhou} when the report is out",
    "{McAllister}'s office holds the consent form",
    "Please contact {Siobhan} {O'Rourke} before discarding",
    "dr. {patel} requested a second opinion",
    "thanks {bjorn}, box found",
    "left a message for {Giulia} {Esposito-Ricci}",
    "patient {KENJI} {MORI} withdrew consent",
    "{Ingrid} said the tube leaked",
    "handed to {farida} {nazarova} at the front desk",
    "{Thaddeus} brought the box",
    "Low tumour content. Macrodissection recommended",
    "KRAS called at low depth; confirm by Sanger sequencing",
    "History of Crohn's disease and Hodgkin lymphoma",
    "Library prepared with Agilent SureSelect panel",
    "variant called in both replicates",
    "QC FAILED, LOW YIELD",
    "Stored at -80 C. Thawed once in March",
    "Insufficient material. New biopsy requested",
    "Gleason score 7; perineural invasion present",
    "spoke with the courier about dry ice",
    "Extracted on QIAsymphony, eluted in TE buffer",
    "Heavily Pigmented lesion, melanin may inhibit PCR",
    "Decalcified bone; expect short fragments",
    "Lymph Node, left axilla",
]
