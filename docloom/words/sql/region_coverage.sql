-- Each stored or listed region with its column in the cross-tab and its number of words.
SELECT region, heading, coalesce(words, 0) AS words
FROM (
    SELECT region, replace(regexp_replace(lower(region), '[.()]', '', 'g'), ' ', '_') AS heading
    FROM unnest([
        'Ambrelow', 'Askvarn', 'Brynthorn', 'Caldrowe', 'Corvenby', 'Dovrenn', 'Drumvel', 'Elsmoth',
        'Eskrith', 'Farrowen', 'Fenvarrow', 'Gildrath', 'Hessowick', 'Ilvermoor', 'Jorrindale',
        'Kelvath', 'Lothmere', 'Murravel', 'N.E. Thessock', 'Nethrow', 'Orvane (lower)',
        'Orvane (upper)', 'Ostrevane', 'Pellowick', 'Quarrenby', 'Rusmoth', 'Selvarn', 'Tarnovel',
        'Ulvrith', 'Vessowen', 'Wendrith', 'Yarrowmoth', 'Zelmere'
    ]) AS listed (region)
)
FULL JOIN (SELECT region, count(*) AS words FROM counting_words GROUP BY region) USING (region)
