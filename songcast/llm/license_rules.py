"""Signatures of software, data and content licences.

Patterns are matched against words: lower-case letters and digits, joined by one space,
so "GPL-3.0" reads "gpl 3 0". Before each pattern stand its keywords: every text that it
matches holds at least one of them. `NAMES` gives each licence's own names, `NOTICES`
sentences of licence texts and notices.
"""

# What a number of version "3" or "3.0" reads like after a name.
_V = "(?: version| v)?"

NAMES = {
    "gpl-1.0": ("gpl general", rf"(?:gnu )?(?:gpl|general public license){_V} (?:1|v1)(?: 0)?"),
    "gpl-2.0": ("gpl general", rf"(?:gnu )?(?:gpl|general public license){_V} (?:2|v2)(?: 0)?"),
    "gpl-3.0": ("gpl general", rf"(?:gnu )?(?:gpl|general public license){_V} (?:3|v3)(?: 0)?"),
    "lgpl-2.0": ("lgpl lesser library", rf"(?:gnu )?(?:lgpl|library general public license){_V} (?:2|v2) 0"),
    "lgpl-2.1": ("lgpl lesser library", rf"(?:gnu )?(?:lgpl|lesser general public license){_V} (?:2|v2) 1"),
    "lgpl-3.0": ("lgpl lesser library", rf"(?:gnu )?(?:lgpl|lesser general public license){_V} (?:3|v3)(?: 0)?"),
    "lgpl": ("lgpl lesser library", r"(?:gnu )?(?:lgpl|(?:lesser|library) general public license)"),
    "agpl-3.0": ("agpl affero", rf"(?:gnu )?(?:agpl|affero general public license){_V} (?:3|v3)(?: 0)?"),
    "agpl": ("agpl affero", r"(?:gnu )?(?:agpl|affero general public license)"),
    "gfdl-1.2": ("gfdl documentation", rf"(?:gnu )?(?:gfdl|free documentation license){_V} 1 2"),
    "gfdl-1.3": ("gfdl documentation", rf"(?:gnu )?(?:gfdl|free documentation license){_V} 1 3"),
    "gfdl": ("gfdl documentation", r"gfdl|gnu free documentation license"),
    "apache-1.1": ("apache apache2", rf"apache(?: software)? license{_V} 1 1"),
    "apache-2.0": ("apache apache2", rf"apache(?: software)?(?: license)?{_V} 2(?: 0)?|apache2"),
    "mit": ("mit expat", r"(?:the )?mit x11 license|mit licen[cs]ed?|expat licen[cs]e"),
    "mit-0": ("mit expat", r"mit (?:0|no attribution)(?: license)?"),
    "bsd-1-clause": ("bsd freebsd clause", r"bsd 1 clause(?: license)?|(?:1|one) clause bsd(?: license)?"),
    "bsd-2-clause": ("bsd freebsd clause", r"bsd 2 clause(?: license)?|(?:2|two) clause bsd(?: license)?|simplified bsd(?: license)?|freebsd license"),
    "bsd-3-clause": ("bsd freebsd clause", r"bsd 3 clause(?: license)?|(?:3|three) clause bsd(?: license)?|(?:new|modified|revised) bsd(?: license)?"),
    "bsd-4-clause": ("bsd freebsd clause", r"bsd 4 clause(?: license)?|(?:4|four) clause bsd(?: license)?|original bsd license"),
    "bsd": ("bsd freebsd clause", r"bsd(?: style)? licen[cs]ed?"),
    "0bsd": ("0bsd clause", r"0bsd|zero clause bsd(?: license)?"),
    "isc": ("isc", r"isc licen[cs]ed?"),
    "mpl-1.1": ("mpl mozilla", rf"(?:mpl|mozilla public license){_V} 1 1"),
    "mpl-2.0": ("mpl mozilla", rf"(?:mpl|mozilla public license){_V} 2(?: 0)?"),
    "epl-1.0": ("epl eclipse", rf"(?:epl|eclipse public license){_V} 1(?: 0)?"),
    "epl-2.0": ("epl eclipse", rf"(?:epl|eclipse public license){_V} 2(?: 0)?"),
    "edl-1.0": ("eclipse", r"eclipse distribution license(?: v?1 0)?"),
    "cddl-1.0": ("cddl distribution", rf"(?:cddl|common development and distribution license){_V} 1 0"),
    "cddl-1.1": ("cddl distribution", rf"(?:cddl|common development and distribution license){_V} 1 1"),
    "cpl-1.0": ("common", r"common public license(?: (?:version |v)?1 0)?"),
    "ipl-1.0": ("ibm", r"ibm public license(?: (?:version |v)?1 0)?"),
    "artistic-1.0": ("artistic", r"artistic license (?:version )?1 0"),
    "artistic-2.0": ("artistic", r"artistic license (?:version )?2 0"),
    "artistic": ("artistic", r"artistic license"),
    "bsl-1.0": ("boost", r"boost software license(?: (?:version )?1 0)?"),
    "busl-1.1": ("business", r"business source license(?: (?:version )?1 1)?"),
    "sspl-1.0": ("server", r"server side public license(?: (?:version |v)?1)?"),
    "elastic-2.0": ("elastic", r"elastic license(?: (?:version )?2 0)?"),
    "zlib": ("zlib", r"zlib(?: libpng)? license"),
    "libpng": ("libpng png", r"(?:libpng|png reference library) license"),
    "unlicense": ("unlicense", r"the unlicense|unlicense org"),
    "wtfpl": ("wtfpl fuck", r"wtfpl|do what the fuck you want to public license"),
    "openssl": ("openssl", r"openssl license"),
    "postgresql": ("postgresql", r"postgresql license"),
    "python-2.0": ("psf python", r"(?:psf|python software foundation) license"),
    "php-3.01": ("php", r"php license(?: (?:version )?3 01)?"),
    "ruby": ("ruby", r"ruby license"),
    "perl": ("perl", r"(?:same|under the) terms as perl itself"),
    "ncsa": ("ncsa illinois", r"university of illinois ncsa open source license|ncsa license"),
    "x11": ("x11 consortium", r"x11 license|x consortium license"),
    "w3c": ("w3c", r"w3c software (?:and document )?(?:notice and )?license"),
    "afl-3.0": ("academic", r"academic free license(?: (?:version |v)?3 0)?"),
    "osl-3.0": ("software", r"open software license(?: (?:version |v)?3 0)?"),
    "eupl-1.1": ("eupl european", r"european union public licen[cs]e(?: version)? (?:v )?1 1|eupl 1 1"),
    "eupl-1.2": ("eupl european", r"european union public licen[cs]e(?: version)? (?:v )?1 2|eupl 1 2"),
    "cecill-2.1": ("cecill", r"cecill(?: free software license agreement)?(?: version)? 2 1"),
    "cecill": ("cecill", r"cecill license"),
    "ms-pl": ("microsoft ms", r"microsoft public license|ms pl license"),
    "ms-rl": ("microsoft ms", r"microsoft reciprocal license"),
    "apsl-2.0": ("apple", r"apple public source license(?: (?:version )?2 0)?"),
    "upl-1.0": ("permissive", r"universal permissive license(?: (?:version |v)?1 0)?"),
    "mulan-2.0": ("mulan", r"mulan (?:psl|permissive software license)(?: v(?:ersion )?2)?"),
    "qpl-1.0": ("q", r"q public license(?: (?:version )?1 0)?"),
    "sleepycat": ("sleepycat", r"sleepycat license"),
    "vim": ("vim", r"vim license"),
    "curl": ("curl", r"curl license"),
    "ofl-1.1": ("ofl sil", r"sil open font license(?: (?:version )?1 1)?|ofl 1 1"),
    "ubuntu-font-1.0": ("ubuntu", r"ubuntu font licen[cs]e"),
    "bitstream-vera": ("bitstream", r"bitstream vera(?: fonts)? (?:copyright|license)"),
    "odbl-1.0": ("odbl database", r"open (?:database|data commons open database) license(?: (?:version |v)?1 0)?|odbl"),
    "odc-by-1.0": ("odc commons", r"open data commons attribution license|odc by"),
    "pddl-1.0": ("pddl dedication", r"(?:open data commons )?public domain dedication and license|pddl"),
    "cdla-permissive-2.0": ("community", r"community data license agreement permissive(?: (?:version )?2 0)?"),
    "cdla-sharing-1.0": ("community", r"community data license agreement sharing(?: (?:version )?1 0)?"),
    "ogl-uk-3.0": ("government", r"open government licen[cs]e(?: v(?:ersion )?3 0)?"),
    "etalab-2.0": ("ouverte", r"licence ouverte(?: (?:version )?2 0)?"),
    "cc0-1.0": ("cc0 zero", r"cc0(?: 1 0)?|(?:cc|creative commons) zero(?: v?1 0)?"),
    "cc-by-1.0": ("cc creative", r"(?:cc by|creative commons attribution) 1 0"),
    "cc-by-2.0": ("cc creative", r"(?:cc by|creative commons attribution) 2 0"),
    "cc-by-2.5": ("cc creative", r"(?:cc by|creative commons attribution) 2 5"),
    "cc-by-3.0": ("cc creative", r"(?:cc by|creative commons attribution)(?: unported)? 3 0"),
    "cc-by-4.0": ("cc creative", r"(?:cc by|creative commons attribution)(?: international)? 4 0"),
    "cc-by-sa-2.0": ("cc creative", r"(?:cc by sa|creative commons attribution share ?alike) 2 0"),
    "cc-by-sa-2.5": ("cc creative", r"(?:cc by sa|creative commons attribution share ?alike) 2 5"),
    "cc-by-sa-3.0": ("cc creative", r"(?:cc by sa|creative commons attribution share ?alike)(?: unported)? 3 0"),
    "cc-by-sa-4.0": ("cc creative", r"(?:cc by sa|creative commons attribution share ?alike)(?: international)? 4 0"),
    "cc-by-sa": ("cc creative", r"cc by sa|creative commons attribution share ?alike"),
    "cc-by-nc-2.0": ("cc creative", r"(?:cc by nc|creative commons attribution non ?commercial) 2 0"),
    "cc-by-nc-3.0": ("cc creative", r"(?:cc by nc|creative commons attribution non ?commercial)(?: unported)? 3 0"),
    "cc-by-nc-4.0": ("cc creative", r"(?:cc by nc|creative commons attribution non ?commercial)(?: international)? 4 0"),
    "cc-by-nc": ("cc creative", r"cc by nc|creative commons attribution non ?commercial"),
    "cc-by-nd-3.0": ("cc creative", r"(?:cc by nd|creative commons attribution no ?deriv(?:ative)?s)(?: unported)? 3 0"),
    "cc-by-nd-4.0": ("cc creative", r"(?:cc by nd|creative commons attribution no ?deriv(?:ative)?s)(?: international)? 4 0"),
    "cc-by-nd": ("cc creative", r"cc by nd|creative commons attribution no ?deriv(?:ative)?s"),
    "cc-by-nc-sa-3.0": ("cc creative", r"(?:cc by nc sa|creative commons attribution non ?commercial share ?alike)(?: unported)? 3 0"),
    "cc-by-nc-sa-4.0": ("cc creative", r"(?:cc by nc sa|creative commons attribution non ?commercial share ?alike)(?: international)? 4 0"),
    "cc-by-nc-sa": ("cc creative", r"cc by nc sa|creative commons attribution non ?commercial share ?alike"),
    "cc-by-nc-nd-3.0": ("cc creative", r"(?:cc by nc nd|creative commons attribution non ?commercial no ?deriv(?:ative)?s)(?: unported)? 3 0"),
    "cc-by-nc-nd-4.0": ("cc creative", r"(?:cc by nc nd|creative commons attribution non ?commercial no ?deriv(?:ative)?s)(?: international)? 4 0"),
    "cc-by-nc-nd": ("cc creative", r"cc by nc nd|creative commons attribution non ?commercial no ?deriv(?:ative)?s"),
    "openrail": ("openrail rail", r"(?:bigscience |creativeml )?open ?rail(?: m)?(?: license)?"),
    "llama": ("llama", r"llama(?: \d)*(?: community)? license(?: agreement)?"),
}

NOTICES = [
    ("mit", "hereby", r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit", "sublicense", r"without restriction including without limitation the rights to use copy modify merge publish distribute sublicense"),
    ("isc", "hereby", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "endorse", r"neither the name of (?:\w+ ){1,12}nor the names of its contributors may be used to endorse or promote"),
    ("bsd-4-clause", "advertising", r"all advertising materials mentioning features or use of this software must display"),
    ("apache-2.0", "compliance", r"you may not use this file except in compliance with the license"),
    ("apache-2.0", "apache", r"apache org licenses license 2 0"),
    ("gpl", "redistribute", r"this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("gpl-2.0", "option", r"either version 2 of the license or at your option any later version"),
    ("gpl-3.0", "option", r"either version 3 of the license or at your option any later version"),
    ("gpl", "gnu", r"gnu org licenses gpl"),
    ("lgpl", "redistribute", r"this library is free software you can redistribute it and or modify it"),
    ("lgpl", "gnu", r"gnu org licenses lgpl"),
    ("agpl", "gnu", r"gnu org licenses agpl"),
    ("mpl-2.0", "mozilla", r"this source code form is subject to the terms of the mozilla public license"),
    ("mpl-2.0", "mozilla", r"mozilla org mpl 2 0"),
    ("epl-1.0", "eclipse", r"eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", r"eclipse org legal epl (?:2 0|v20)"),
    ("bsl-1.0", "boost", r"boost org license 1 0 txt"),
    ("zlib", "warranty", r"this software is provided as is without any express or implied warranty in no event will the authors be held liable"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("wtfpl", "fuck", r"you just do what the fuck you want to"),
    ("cc0-1.0", "creativecommons", r"creativecommons org publicdomain zero 1 0"),
    ("cc-by", "creativecommons", r"creativecommons org licenses by \d \d"),
    ("cc-by-sa", "creativecommons", r"creativecommons org licenses by sa"),
    ("cc-by-nc", "creativecommons", r"creativecommons org licenses by nc \d"),
    ("cc-by-nd", "creativecommons", r"creativecommons org licenses by nd"),
    ("cc-by-nc-sa", "creativecommons", r"creativecommons org licenses by nc sa"),
    ("cc-by-nc-nd", "creativecommons", r"creativecommons org licenses by nc nd"),
    ("public-domain", "domain", r"(?:released|placed|dedicated) (?:in|into|to) the public domain"),
    ("public-domain", "domain", r"this (?:work|software|text|file|code) is in the public domain"),
    ("proprietary", "reserved", r"all rights(?: are)? reserved"),
    ("proprietary", "reproduced", r"no part of this (?:publication|book|document|work) may be reproduced"),
    ("proprietary", "prohibited", r"unauthori[sz]ed (?:copying|reproduction|distribution|use)(?: \w+){0,8} (?:is )?(?:strictly )?prohibited"),
    ("proprietary", "confidential", r"proprietary and confidential|confidential and proprietary"),
    ("proprietary", "without", r"may not be (?:reproduced|copied|redistributed|republished)(?: \w+){0,8} without (?:the )?(?:prior |express )*(?:written )?(?:permission|consent)"),
    ("non-commercial", "use", r"for (?:non ?commercial|personal|educational) use only"),
    ("non-commercial", "commercial", r"commercial use (?:of this \w+ )?is (?:not permitted|prohibited|forbidden)"),
    ("permission", "reprinted", r"reprinted (?:with|by) permission"),
    ("permission", "permission", r"used (?:with|by) permission"),
    ("no-ai-training", "used", r"may not be used (?:to train|for (?:the )?training(?: of)?)"),
]
