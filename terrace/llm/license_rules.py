"""License detection rules, as regexes over a text's lowercased words joined by single spaces.

Rules match whole words. Words in angle brackets are prefilter keywords: a rule is evaluated only
on texts that contain all of them, so they must not appear in an optional group or an alternation.
"""

# Phrases whose positions are always reported, regardless of overlapping matches.
BASE_PHRASES = (
    ("gpl", "<gnu> general public <license>"),
    ("apache", "<apache> <license>"),
    ("cc-by", "<cc> <by>"),
    ("mit", "<mit> <license>"),
)

LICENSE = "licen[sc]e"
VERSION_PREFIX = "(?:version |ver |v ?)?"
_OFFERED = "(?:licensed|released|distributed|available|published)"
_UNDER = "under (?:the terms of )?(?:the |an? )?"
_PUBLISHED = "as published by the free software foundation (?:either )?"
_LATER = "or (?:at your option )?(?:any )?(?:later|newer|higher|above)"
_GPL = f"(?:gnu )?<general> <public> {LICENSE} (?:gpl )?(?:{_PUBLISHED})?"
_LGPL = f"(?:gnu )?(?:lesser|library) <general> <public> {LICENSE} (?:lgpl )?(?:{_PUBLISHED})?"
_AGPL = f"(?:gnu )?<affero> general public {LICENSE} (?:agpl )?(?:{_PUBLISHED})?"
_CC = "<creative> <commons> (?:attribution|by)"
_NC = "(?:non ?commercial|nc)"
_ND = r"(?:no ?deriv\w*(?: works)?|nd)"
_SA = "(?:share ?alike|sa)"

# Phrases that mention a license without granting it. They suppress nested matches and have no label.
DISCLAIMERS = (
    rf"<not> {_OFFERED} {_UNDER}(?:\w+ ){{1,4}}{LICENSE}",
    rf"<not> {_OFFERED} {_UNDER}(?:[al]?gpl\w*|cc by)",
    rf"no <longer> {_OFFERED} {_UNDER}(?:\w+ ){{1,4}}{LICENSE}",
    rf"<incompatible> with (?:the )?(?:(?:\w+ ){{1,4}}{LICENSE}|(?:gnu )?[al]?gpl\w*)",
    rf"<compatible> with (?:the )?(?:(?:\w+ ){{1,4}}{LICENSE}|(?:gnu )?[al]?gpl\w*)",
    "<not> (?:in|part of) the public <domain>",
)

# Excerpts from license texts and standard notices.
WORDINGS = (
    (
        "mit",
        "permission is <hereby> granted free of <charge> to any person obtaining a copy",
    ),
    (
        "mit",
        "this permission notice shall be included in all copies or <substantial> portions",
    ),
    (
        "x11",
        "except as contained in this notice the name of the x <consortium> shall not be used",
    ),
    ("ncsa", "to <deal> with the software without <restriction>"),
    ("bsl-1.0", "free of <charge> to any person or <organization> obtaining a copy"),
    (
        "0bsd",
        "distribute this software for any purpose with or without <fee> is <hereby> granted",
    ),
    (
        "isc",
        "distribute this software for any purpose with or without <fee> is <hereby> granted "
        "provided that the above copyright notice",
    ),
    (
        "hpnd",
        "its <documentation> for any purpose and without <fee> is hereby granted provided",
    ),
    (
        "postgresql",
        "for any purpose without <fee> and without a written <agreement> is hereby",
    ),
    ("bsd", "<redistribution> and use in source and <binary> forms"),
    (
        "bsd-2-clause",
        r"<redistribution> and use in source and <binary> forms(?: \w+){20,80}? "
        "provided with the distribution this software is provided",
    ),
    (
        "bsd-3-clause",
        r"<redistribution> and use in source and <binary> forms(?: \w+){20,120}? "
        "to <endorse> or promote products",
    ),
    (
        "bsd-4-clause",
        r"<redistribution> and use in source and binary forms(?: \w+){20,80}? "
        r"all <advertising> materials(?: \w+){10,80}? to endorse or promote products derived",
    ),
    (
        "bsd-3-clause-clear",
        "no express or implied licenses to any party s <patent> rights",
    ),
    ("zlib", "the origin of this software must not be <misrepresented>"),
    ("zlib", "<altered> source versions must be <plainly> marked as such"),
    (
        "unlicense",
        "this is free and <unencumbered> software released into the public domain",
    ),
    (
        "apache-2.0",
        f"you may not use this file except in <compliance> with the {LICENSE}",
    ),
    (
        "apache-2.0",
        "licensed to the <apache> software foundation asf under one or more",
    ),
    (
        "apache-1.1",
        "this product includes software developed by the <apache> software foundation",
    ),
    ("mpl-2.0", "if a copy of the <mpl> was not distributed with this file"),
    ("mpl-1.1", "the <initial> <developer> of the original code is"),
    ("epl", "the <accompanying> program is provided under the terms of this <eclipse>"),
    ("cddl", "include this <cddl> header in each file"),
    (
        "gpl-3.0",
        f"the gnu general public {LICENSE} is a free <copyleft> {LICENSE} for software",
    ),
    (
        "agpl-3.0",
        "ensure <cooperation> with the community in the case of network <server>",
    ),
    (
        "gfdl",
        "with no <invariant> sections no front cover texts and no back cover texts",
    ),
    ("artistic-perl", "under the same terms as <perl> (?:5 )?itself"),
    ("ruby", "under the same terms as <ruby>(?: itself)?"),
    ("openssl", "developed by the <openssl> project for use in the openssl toolkit"),
    ("php", "this product includes <php> software freely available from"),
    ("json", "the software shall be used for good not <evil>"),
    ("beerware", "you can buy me a <beer> in return"),
    ("blessing", "in place of a legal notice here is a <blessing>"),
    (
        "fsfap",
        "are permitted in any <medium> without <royalty> provided the copyright notice",
    ),
    (
        "fsful",
        "<unlimited> permission to copy (?:distribute and modify|and or distribute) it",
    ),
    ("ofl", "neither the <font> software nor any of its individual components"),
    ("unicode", "obtaining a copy of the <unicode> data files"),
    ("ijg", "based in part on the work of the independent <jpeg> group"),
    ("cc0", "has <waived> all copyright and related or neighbou?ring rights"),
    (
        "commons-clause",
        f"the {LICENSE} does not <grant> to you the right to <sell> the software",
    ),
    (
        "elastic-2.0",
        "provide the software to third parties as a <hosted> or <managed> service",
    ),
    ("ogl-uk", "contains public <sector> information licensed under"),
    (
        "us-government",
        "(?:is a )?work of the (?:u s|us|united states)(?: federal)? <government>",
    ),
    (
        "classpath-exception",
        "permission to link this library with <independent> <modules>",
    ),
)

# URLs where licenses are published.
ADDRESSES = (
    ("apache", "<apache> org <licenses>"),
    ("apache-1.1", "<apache> org <licenses> license 1 1"),
    ("apache-2.0", "<apache> org <licenses> license 2 0"),
    ("gpl", "<gnu> org (?:licenses|copyleft) <gpl>"),
    ("gpl-2.0", "<gnu> org licenses (?:old licenses )?<gpl> 2 0"),
    ("gpl-3.0", "<gnu> org licenses <gpl> 3 0"),
    ("lgpl", "<gnu> org (?:licenses lgpl|copyleft lesser)"),
    ("lgpl-2.1", "<gnu> org licenses (?:old licenses )?<lgpl> 2 1"),
    ("lgpl-3.0", "<gnu> org licenses <lgpl> 3 0"),
    ("agpl-3.0", "<gnu> org licenses <agpl>(?: 3 0)?"),
    ("gfdl", "<gnu> org (?:licenses|copyleft) <fdl>"),
    ("mit", "<opensource> org licenses? <mit>(?: license)?"),
    ("isc", "<opensource> org licenses? <isc>"),
    ("bsd-2-clause", "<opensource> org licenses? <bsd> 2 clause"),
    ("bsd-3-clause", "<opensource> org licenses? <bsd> 3 clause"),
    ("mpl", "<mozilla> org (?:en us )?<mpl>"),
    ("mpl-2.0", "<mozilla> org (?:en us )?<mpl> 2 0"),
    ("epl-1.0", "<eclipse> org legal <epl> v10"),
    ("epl-2.0", "<eclipse> org legal <epl> (?:2 0|v20)"),
    ("bsl-1.0", "<boost> org license 1 0"),
    ("unlicense", "<unlicense> org"),
    ("wtfpl", "<wtfpl> net"),
    ("ofl", "scripts <sil> org <ofl>"),
    ("lppl", "<latex> project org <lppl>"),
    ("php", "<php> net <license>"),
    ("psf", r"docs <python> org (?:\d )?<license>"),
    ("cc-by", "<creativecommons> org licenses by"),
    ("cc-by-sa", "<creativecommons> org licenses by sa"),
    ("cc-by-nd", "<creativecommons> org licenses by nd"),
    ("cc-by-nc", "<creativecommons> org licenses by nc"),
    ("cc-by-nc-sa", "<creativecommons> org licenses by nc sa"),
    ("cc-by-nc-nd", "<creativecommons> org licenses by (?:nc nd|nd nc)"),
    ("cc0", "<creativecommons> org publicdomain zero"),
    ("public-domain", "<creativecommons> org publicdomain mark"),
    ("odbl", "<opendatacommons> org licenses odbl"),
    ("odc-by", "<opendatacommons> org licenses by"),
    ("pddl", "<opendatacommons> org licenses pddl"),
    ("ogl-uk", "<nationalarchives> gov uk doc open government licence"),
)

# License names that specify a version or variant.
EXACT_NAMES = (
    ("gpl-1.0", f"{_GPL}{VERSION_PREFIX}1(?: 0)?"),
    ("gpl-2.0", f"{_GPL}{VERSION_PREFIX}2(?: 0)?"),
    ("gpl-3.0", f"{_GPL}{VERSION_PREFIX}3(?: 0)?"),
    (
        "gpl-2.0-or-later",
        f"{_GPL}{VERSION_PREFIX}2 (?:0 )?(?:of the {LICENSE} )?{_LATER}",
    ),
    (
        "gpl-3.0-or-later",
        f"{_GPL}{VERSION_PREFIX}3 (?:0 )?(?:of the {LICENSE} )?{_LATER}",
    ),
    ("gpl-2.0", f"version 2 of the <gnu> general public {LICENSE}"),
    ("gpl-3.0", f"version 3 of the <gnu> general public {LICENSE}"),
    ("gpl-2.0", f"(?:gnu )?<gpl> {VERSION_PREFIX}2(?: 0)?"),
    ("gpl-3.0", f"(?:gnu )?<gpl> {VERSION_PREFIX}3(?: 0)?"),
    ("gpl-2.0-or-later", f"(?:gnu )?<gpl> {VERSION_PREFIX}2 (?:0 )?{_LATER}"),
    ("gpl-3.0-or-later", f"(?:gnu )?<gpl> {VERSION_PREFIX}3 (?:0 )?{_LATER}"),
    ("gpl-2.0", "<gplv2>"),
    ("gpl-3.0", "<gplv3>"),
    ("gpl-2.0-or-later", f"<gplv2> {_LATER}"),
    ("gpl-3.0-or-later", f"<gplv3> {_LATER}"),
    ("lgpl-2.0", f"{_LGPL}{VERSION_PREFIX}2(?: 0)?"),
    ("lgpl-2.1", f"{_LGPL}{VERSION_PREFIX}2 1"),
    ("lgpl-3.0", f"{_LGPL}{VERSION_PREFIX}3(?: 0)?"),
    (
        "lgpl-2.0-or-later",
        f"{_LGPL}{VERSION_PREFIX}2 (?:0 )?(?:of the {LICENSE} )?{_LATER}",
    ),
    ("lgpl-2.1-or-later", f"{_LGPL}{VERSION_PREFIX}2 1 (?:of the {LICENSE} )?{_LATER}"),
    (
        "lgpl-3.0-or-later",
        f"{_LGPL}{VERSION_PREFIX}3 (?:0 )?(?:of the {LICENSE} )?{_LATER}",
    ),
    ("lgpl-2.0", f"(?:gnu )?<lgpl> {VERSION_PREFIX}2(?: 0)?"),
    ("lgpl-2.1", f"(?:gnu )?<lgpl> {VERSION_PREFIX}2 1"),
    ("lgpl-3.0", f"(?:gnu )?<lgpl> {VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-2.1-or-later", f"(?:gnu )?<lgpl> {VERSION_PREFIX}2 1 {_LATER}"),
    ("lgpl-3.0-or-later", f"(?:gnu )?<lgpl> {VERSION_PREFIX}3 (?:0 )?{_LATER}"),
    ("lgpl-2.0", "<lgplv2>"),
    ("lgpl-2.1", "<lgplv2> 1"),
    ("lgpl-3.0", "<lgplv3>"),
    ("agpl-1.0", f"{_AGPL}{VERSION_PREFIX}1(?: 0)?"),
    ("agpl-3.0", f"{_AGPL}{VERSION_PREFIX}3(?: 0)?"),
    (
        "agpl-3.0-or-later",
        f"{_AGPL}{VERSION_PREFIX}3 (?:0 )?(?:of the {LICENSE} )?{_LATER}",
    ),
    ("agpl-3.0", f"(?:gnu )?<agpl> {VERSION_PREFIX}3(?: 0)?"),
    ("agpl-3.0-or-later", f"(?:gnu )?<agpl> {VERSION_PREFIX}3 (?:0 )?{_LATER}"),
    ("agpl-3.0", "<agplv3>"),
    ("gfdl-1.1", f"<gnu> free <documentation> {LICENSE} {VERSION_PREFIX}1 1"),
    ("gfdl-1.2", f"<gnu> free <documentation> {LICENSE} {VERSION_PREFIX}1 2"),
    ("gfdl-1.3", f"<gnu> free <documentation> {LICENSE} {VERSION_PREFIX}1 3"),
    ("apache-1.0", f"<apache> (?:software )?{LICENSE} {VERSION_PREFIX}1 0"),
    ("apache-1.1", f"<apache> (?:software )?{LICENSE} {VERSION_PREFIX}1 1"),
    ("apache-2.0", f"<apache> (?:software )?{LICENSE} {VERSION_PREFIX}2(?: 0)?"),
    ("apache-2.0", f"<apache> {VERSION_PREFIX}2 (?:0 )?{LICENSE}d?"),
    (
        "apache-2.0",
        f"(?:{LICENSE} |identifier |{_UNDER})<apache> {VERSION_PREFIX}2(?: 0)?",
    ),
    ("mit", "<spdx> license identifier <mit>"),
    ("mit-0", "<spdx> license identifier <mit> 0"),
    ("mit-0", "<mit> no <attribution>"),
    ("isc", "<spdx> license identifier <isc>"),
    ("zlib", "<spdx> license identifier <zlib>"),
    ("0bsd", "<0bsd>"),
    ("0bsd", f"(?:zero|0) clause <bsd>(?: {LICENSE})?"),
    ("0bsd", "<bsd> zero <clause>"),
    ("bsd-2-clause", "<bsd> (?:2|two) <clause>"),
    ("bsd-3-clause", "<bsd> (?:3|three) <clause>"),
    ("bsd-4-clause", "<bsd> (?:4|four) <clause>"),
    ("bsd-2-clause", f"(?:(?:2|two) clause|simplified) <bsd>(?: {LICENSE})?"),
    (
        "bsd-3-clause",
        f"(?:(?:3|three) clause|new|modified|revised) <bsd>(?: {LICENSE})?",
    ),
    ("bsd-4-clause", f"(?:(?:4|four) clause|original|old) <bsd> {LICENSE}"),
    ("bsd-2-clause", f"<freebsd> {LICENSE}"),
    ("bsd-2-clause-patent", "<bsd> 2 clause (?:plus )?<patent>"),
    ("bsd-3-clause-clear", "<bsd> 3 clause <clear>"),
    ("mpl-1.0", f"<mozilla> public {LICENSE} {VERSION_PREFIX}1 0"),
    ("mpl-1.1", f"<mozilla> public {LICENSE} {VERSION_PREFIX}1 1"),
    ("mpl-2.0", f"<mozilla> public {LICENSE} {VERSION_PREFIX}2(?: 0)?"),
    ("mpl-1.1", f"<mpl> {VERSION_PREFIX}1 1"),
    ("mpl-2.0", f"<mpl> {VERSION_PREFIX}2(?: 0)?"),
    ("epl-1.0", f"<eclipse> public {LICENSE} {VERSION_PREFIX}1(?: 0)?"),
    ("epl-2.0", f"<eclipse> public {LICENSE} {VERSION_PREFIX}2(?: 0)?"),
    ("epl-1.0", f"<epl> {VERSION_PREFIX}1 0"),
    ("epl-2.0", f"<epl> {VERSION_PREFIX}2 0"),
    ("cddl-1.0", f"<cddl> {VERSION_PREFIX}1 0"),
    ("cddl-1.1", f"<cddl> {VERSION_PREFIX}1 1"),
    ("eupl-1.1", f"<eupl> {VERSION_PREFIX}1 1"),
    ("eupl-1.2", f"<eupl> {VERSION_PREFIX}1 2"),
    ("artistic-1.0", f"<artistic> (?:{LICENSE} )?{VERSION_PREFIX}1 0"),
    ("artistic-2.0", f"<artistic> (?:{LICENSE} )?{VERSION_PREFIX}2 0"),
    ("afl-2.1", f"<afl> {VERSION_PREFIX}2 1"),
    ("afl-3.0", f"<afl> {VERSION_PREFIX}3 0"),
    ("osl-3.0", f"<osl> {VERSION_PREFIX}3 0"),
    ("ecl-2.0", f"<educational> community {LICENSE} {VERSION_PREFIX}2(?: 0)?"),
    ("bsl-1.0", f"<boost> software {LICENSE}"),
    ("bsl-1.0", "<bsl> 1 0"),
    ("busl-1.1", f"<business> <source> {LICENSE} {VERSION_PREFIX}1 1"),
    ("busl-1.1", "<busl> 1 1"),
    ("elastic-2.0", f"<elastic> {LICENSE} {VERSION_PREFIX}2(?: 0)?"),
    ("ofl-1.1", f"(?:sil )?open <font> {LICENSE} {VERSION_PREFIX}1 1"),
    ("ofl-1.1", f"<ofl> {VERSION_PREFIX}1 1"),
    ("lppl-1.3", f"<lppl> {VERSION_PREFIX}1 3[abc]?"),
    ("php-3.01", f"version 3 01 of the <php> {LICENSE}"),
    ("zpl-2.1", f"<zpl> {VERSION_PREFIX}2 1"),
    ("apsl-2.0", f"<apple> public source {LICENSE} {VERSION_PREFIX}2(?: 0)?"),
    ("cecill-2", f"<cecill> (?:{LICENSE} )?{VERSION_PREFIX}2"),
    ("cecill-b", "<cecill> b"),
    ("cecill-c", "<cecill> c"),
    ("mulanpsl-2.0", f"<mulan> psl {VERSION_PREFIX}2"),
    ("blueoak-1.0.0", f"blue <oak> model {LICENSE}"),
    ("upl-1.0", f"<universal> <permissive> {LICENSE}"),
    ("cern-ohl-p", "<cern> ohl p"),
    ("cern-ohl-s", "<cern> ohl s"),
    ("cern-ohl-w", "<cern> ohl w"),
    ("cdla-permissive", "<cdla> permissive"),
    ("cdla-sharing", "<cdla> sharing"),
    ("polyform-noncommercial", "<polyform> noncommercial"),
    ("polyform-shield", "<polyform> shield"),
    ("polyform-small-business", "<polyform> small business"),
    ("cc-by", _CC),
    ("cc-by-sa", f"{_CC} {_SA}"),
    ("cc-by-nd", f"{_CC} {_ND}"),
    ("cc-by-nc", f"{_CC} {_NC}"),
    ("cc-by-nc-sa", f"{_CC} {_NC} {_SA}"),
    ("cc-by-nc-nd", f"{_CC} {_NC} {_ND}"),
    ("cc-by", "<cc> by [1-4] [05]"),
    ("cc-by-sa", "<cc> by <sa>"),
    ("cc-by-nd", "<cc> by <nd>"),
    ("cc-by-nc", "<cc> by <nc>"),
    ("cc-by-nc-sa", "<cc> by <nc> sa"),
    ("cc-by-nc-nd", "<cc> by <nc> nd"),
    (
        "cc-by",
        "creative <commons> (?:namensnennung|reconocimiento|atribución|paternité)",
    ),
    (
        "cc-by-sa",
        "(?:creative commons )?<namensnennung> weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-nc", "(?:creative commons )?<namensnennung> nicht ?kommerziell"),
    ("cc-by-nd", r"(?:creative commons )?<namensnennung> keine ?bearbeitung\w*"),
    (
        "cc-by-sa",
        "(?:creative commons )?attribution <partage> dans les mêmes conditions",
    ),
    (
        "cc-by-nc",
        "(?:creative commons )?attribution pas d[ ’]utilisation <commerciale>",
    ),
    ("cc-by-nd", "(?:creative commons )?<attribution> pas de <modification>"),
    (
        "cc-by-sa",
        "(?:creative commons )?(?:reconocimiento|atribución) <compartirigual>",
    ),
    ("cc-by-nc", "(?:creative commons )?(?:reconocimiento|atribución) <nocomercial>"),
    ("cc0", "<cc0>(?: 1 0)?(?: universal)?(?: public domain dedication)?"),
    ("cc0", "<creative> <commons> zero"),
    ("dl-de-by-2.0", "<datenlizenz> deutschland namensnennung"),
    ("dl-de-zero-2.0", "<datenlizenz> deutschland zero"),
    ("llvm-exception", "with <llvm> exceptions?"),
    ("classpath-exception", "<classpath> exception"),
    ("gcc-exception", "<gcc> runtime library exception"),
)

# License family names and generic statements of usage terms.
NAMES = (
    ("gpl", f"(?:gnu )?<general> <public> {LICENSE}"),
    ("gpl", f"<gnu> (?:gpl|public {LICENSE})"),
    ("gpl", "licence <publique> générale <gnu>"),
    ("gpl", "<licencia> pública general (?:de )?<gnu>"),
    ("lgpl", f"(?:gnu )?(?:lesser|library) (?:gnu )?<general> <public> {LICENSE}"),
    ("agpl", f"(?:gnu )?<affero> (?:gnu )?(?:general public {LICENSE}|gpl)"),
    ("gfdl", f"<gnu> free <documentation> {LICENSE}"),
    ("gfdl", "<gnu> lizenz für freie <dokumentation>"),
    ("apache", "<apache> (?:software license|licence|licensed|lizenz)"),
    ("apache", "(?:licence|licencia) <apache>"),
    ("mit", "<mit> <licence>"),
    ("mit", "<mit> <licensed>"),
    ("mit", "<license> <mit>"),
    ("mit", "<licence> <mit>"),
    ("mit", "<licencia> <mit>"),
    ("mit", "unter der <mit> <lizenz>"),
    ("mit", f"<expat> {LICENSE}"),
    ("x11", f"<x11> {LICENSE}"),
    ("bsd", f"<bsd> (?:style |like )?(?:{LICENSE}d?|lizenz)"),
    ("isc", f"<isc> {LICENSE}"),
    ("zlib", f"<zlib> (?:libpng )?{LICENSE}"),
    ("libpng", f"<libpng> {LICENSE}"),
    ("mpl", f"<mozilla> public {LICENSE}"),
    ("npl", f"<netscape> public {LICENSE}"),
    ("epl", f"<eclipse> public {LICENSE}"),
    ("edl", f"<eclipse> distribution {LICENSE}"),
    ("cpl", f"<common> <public> {LICENSE}"),
    ("cpal", f"<common> public <attribution> {LICENSE}"),
    ("ipl", f"<ibm> public {LICENSE}"),
    ("spl", f"<sun> <public> {LICENSE}"),
    ("cddl", f"common <development> and <distribution> {LICENSE}"),
    ("eupl", f"<european> <union> public {LICENSE}"),
    ("artistic", f"(?:perl |{_UNDER})<artistic> {LICENSE}"),
    ("afl", f"<academic> free {LICENSE}"),
    ("osl", f"<open> <software> {LICENSE}"),
    ("apsl", f"<apple> public source {LICENSE}"),
    ("ms-pl", f"<microsoft> public {LICENSE}"),
    ("ms-rl", f"<microsoft> reciprocal {LICENSE}"),
    ("ncsa", f"<ncsa> open source {LICENSE}"),
    ("nasa", "<nasa> open source agreement"),
    ("psf", f"<python> software foundation {LICENSE}"),
    ("psf", f"<psf> {LICENSE}"),
    ("php", f"<php> {LICENSE}"),
    ("ruby", f"<ruby> {LICENSE}"),
    ("postgresql", f"<postgresql> {LICENSE}"),
    ("openssl", f"<openssl> {LICENSE}"),
    ("openldap", f"<openldap> public {LICENSE}"),
    ("sleepycat", f"<sleepycat> (?:public )?{LICENSE}"),
    ("vim", f"<vim> {LICENSE}"),
    ("ftl", f"<freetype> (?:project )?{LICENSE}"),
    ("imagemagick", f"<imagemagick> {LICENSE}"),
    ("erlpl", f"<erlang> public {LICENSE}"),
    ("qpl", f"<q> <public> {LICENSE}"),
    ("rpl", f"<reciprocal> public {LICENSE}"),
    ("zpl", f"<zope> public {LICENSE}"),
    ("w3c", f"<w3c> (?:software|document) (?:and document )?(?:notice and )?{LICENSE}"),
    ("unicode", f"<unicode> (?:inc )?{LICENSE}"),
    ("lppl", f"<latex> project public {LICENSE}"),
    ("ofl", f"(?:sil )?open <font> {LICENSE}"),
    ("ufl", f"<ubuntu> font {LICENSE}"),
    ("cern-ohl", f"<cern> open hardware {LICENSE}"),
    ("sspl", f"<server> <side> public {LICENSE}"),
    ("busl", f"<business> <source> {LICENSE}"),
    ("fsl", f"<functional> <source> {LICENSE}"),
    ("elastic", f"<elastic> {LICENSE}"),
    ("commons-clause", "<commons> <clause>"),
    ("hippocratic", f"<hippocratic> {LICENSE}"),
    ("openrail", "<creativeml> open ?rail"),
    ("unlicense", "the <unlicense>"),
    ("odbl", f"open <database> {LICENSE}"),
    ("odc-by", "open data <commons> <attribution>"),
    ("pddl", f"public domain <dedication> (?:and )?{LICENSE}"),
    ("cdla", f"<community> data {LICENSE} <agreement>"),
    ("ogl-uk", f"open <government> {LICENSE}"),
    ("ogl-canada", f"open <government> {LICENSE} <canada>"),
    ("etalab", "<licence> <ouverte>"),
    ("opl", f"open <publication> {LICENSE}"),
    ("lal", f"<free> <art> {LICENSE}"),
    ("lal", "<licence> art <libre>"),
    ("creative-commons", f"<creative> <commons> (?:{LICENSE}d?|lizenz)"),
    (
        "public-domain",
        "(?:released|placed|dedicated|put) (?:in|into|to) the <public> <domain>",
    ),
    ("public-domain", r"this \w+ is in the <public> <domain>"),
    ("public-domain", "<public> <domain> mark"),
    ("public-domain", "no known <copyright> <restrictions>"),
    ("all-rights-reserved", "all <rights> <reserved>"),
    ("all-rights-reserved", "alle rechte <vorbehalten>"),
    ("all-rights-reserved", "tous <droits> r[éeÉ]serv[éeÉ]s"),
    ("all-rights-reserved", "todos (?:los derechos|os direitos) <reservados>"),
    ("all-rights-reserved", "tutti i diritti (?:sono )?<riservati>"),
    ("all-rights-reserved", "alle rechten <voorbehouden>"),
    ("proprietary", "<proprietary> and <confidential>"),
    ("proprietary", "<confidential> and <proprietary>"),
    ("proprietary", f"end <user> {LICENSE} <agreement>"),
    (
        "proprietary",
        r"unauthori[sz]ed <copying>(?: \w+){0,8} is (?:strictly )?<prohibited>",
    ),
    ("proprietary", r"no part of this \w+ may be <reproduced>"),
    ("proprietary", "may not be published <broadcast> <rewritten> or redistributed"),
    (
        "non-commercial",
        "for (?:personal (?:and )?)?non <commercial> (?:use|purposes) only",
    ),
    ("non-commercial", "for (?:academic )?<research> (?:use|purposes) only"),
)

# Bare abbreviations and ambiguous phrases, which may be false positives.
MENTIONS = (
    ("gpl", "<gpl>"),
    ("lgpl", "<lgpl>"),
    ("agpl", "<agpl>"),
    ("gfdl", "<gfdl>"),
    ("cddl", "<cddl>"),
    ("eupl", "<eupl>"),
    ("lppl", "<lppl>"),
    ("sspl", "<sspl>"),
    ("odbl", "<odbl>"),
    ("cecill", "<cecill>"),
    ("wtfpl", "<wtfpl>"),
    ("beerware", "<beerware>"),
    ("openrail", "<openrail>"),
    ("unlicense", "<unlicense>"),
    ("proprietary", "<eula>"),
    ("creative-commons", "<creative> <commons>"),
    ("creative-commons", "some <rights> <reserved>"),
    ("public-domain", "<public> <domain>"),
    ("public-domain", "<gemeinfrei>"),
    ("public-domain", "<domaine> <public>"),
    ("copyright", r"<copyright> (?:c |© )?(?:19|20)\d\d"),
)
