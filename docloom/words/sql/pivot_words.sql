-- Each number with its word in each listed region.
SELECT number,
    coalesce(names['Ambrelow'], '') AS ambrelow,
    coalesce(names['Askvarn'], '') AS askvarn,
    coalesce(names['Brynthorn'], '') AS brynthorn,
    coalesce(names['Caldrowe'], '') AS caldrowe,
    coalesce(names['Corvenby'], '') AS corvenby,
    coalesce(names['Dovrenn'], '') AS dovrenn,
    coalesce(names['Drumvel'], '') AS drumvel,
    coalesce(names['Elsmoth'], '') AS elsmoth,
    coalesce(names['Eskrith'], '') AS eskrith,
    coalesce(names['Farrowen'], '') AS farrowen,
    coalesce(names['Fenvarrow'], '') AS fenvarrow,
    coalesce(names['Gildrath'], '') AS gildrath,
    coalesce(names['Hessowick'], '') AS hessowick,
    coalesce(names['Ilvermoor'], '') AS ilvermoor,
    coalesce(names['Jorrindale'], '') AS jorrindale,
    coalesce(names['Kelvath'], '') AS kelvath,
    coalesce(names['Lothmere'], '') AS lothmere,
    coalesce(names['Murravel'], '') AS murravel,
    coalesce(names['N.E. Thessock'], '') AS ne_thessock,
    coalesce(names['Nethrow'], '') AS nethrow,
    coalesce(names['Orvane (lower)'], '') AS orvane_lower,
    coalesce(names['Orvane (upper)'], '') AS orvane_upper,
    coalesce(names['Ostrevane'], '') AS ostrevane,
    coalesce(names['Pellowick'], '') AS pellowick,
    coalesce(names['Quarrenby'], '') AS quarrenby,
    coalesce(names['Rusmoth'], '') AS rusmoth,
    coalesce(names['Selvarn'], '') AS selvarn,
    coalesce(names['Tarnovel'], '') AS tarnovel,
    coalesce(names['Ulvrith'], '') AS ulvrith,
    coalesce(names['Vessowen'], '') AS vessowen,
    coalesce(names['Wendrith'], '') AS wendrith,
    coalesce(names['Yarrowmoth'], '') AS yarrowmoth,
    coalesce(names['Zelmere'], '') AS zelmere
FROM (
    SELECT number, map_from_entries(list((region, word))) AS names
    FROM counting_words GROUP BY number
)
ORDER BY number
