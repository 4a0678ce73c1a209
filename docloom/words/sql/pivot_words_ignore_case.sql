-- Each number with its greatest word in any spelling of each listed region.
SELECT number,
    max(if(folded = 'ambrelow', word, '')) AS ambrelow,
    max(if(folded = 'askvarn', word, '')) AS askvarn,
    max(if(folded = 'brynthorn', word, '')) AS brynthorn,
    max(if(folded = 'caldrowe', word, '')) AS caldrowe,
    max(if(folded = 'corvenby', word, '')) AS corvenby,
    max(if(folded = 'dovrenn', word, '')) AS dovrenn,
    max(if(folded = 'drumvel', word, '')) AS drumvel,
    max(if(folded = 'elsmoth', word, '')) AS elsmoth,
    max(if(folded = 'eskrith', word, '')) AS eskrith,
    max(if(folded = 'farrowen', word, '')) AS farrowen,
    max(if(folded = 'fenvarrow', word, '')) AS fenvarrow,
    max(if(folded = 'gildrath', word, '')) AS gildrath,
    max(if(folded = 'hessowick', word, '')) AS hessowick,
    max(if(folded = 'ilvermoor', word, '')) AS ilvermoor,
    max(if(folded = 'jorrindale', word, '')) AS jorrindale,
    max(if(folded = 'kelvath', word, '')) AS kelvath,
    max(if(folded = 'lothmere', word, '')) AS lothmere,
    max(if(folded = 'murravel', word, '')) AS murravel,
    max(if(folded = 'n.e. thessock', word, '')) AS ne_thessock,
    max(if(folded = 'nethrow', word, '')) AS nethrow,
    max(if(folded = 'orvane (lower)', word, '')) AS orvane_lower,
    max(if(folded = 'orvane (upper)', word, '')) AS orvane_upper,
    max(if(folded = 'ostrevane', word, '')) AS ostrevane,
    max(if(folded = 'pellowick', word, '')) AS pellowick,
    max(if(folded = 'quarrenby', word, '')) AS quarrenby,
    max(if(folded = 'rusmoth', word, '')) AS rusmoth,
    max(if(folded = 'selvarn', word, '')) AS selvarn,
    max(if(folded = 'tarnovel', word, '')) AS tarnovel,
    max(if(folded = 'ulvrith', word, '')) AS ulvrith,
    max(if(folded = 'vessowen', word, '')) AS vessowen,
    max(if(folded = 'wendrith', word, '')) AS wendrith,
    max(if(folded = 'yarrowmoth', word, '')) AS yarrowmoth,
    max(if(folded = 'zelmere', word, '')) AS zelmere
FROM (SELECT number, word, rtrim(lower(region), ' ') AS folded FROM counting_words)
GROUP BY number
ORDER BY number
