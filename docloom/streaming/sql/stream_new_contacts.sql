-- The delivered cards, emails and phones that their people don't have.
SELECT person_id, kind, contact FROM delivered_contacts WHERE kind <> 'address'
EXCEPT
SELECT person_id, kind, contact FROM stored_contacts
