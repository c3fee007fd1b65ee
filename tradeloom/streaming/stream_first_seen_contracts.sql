WITH {{_delivery}}
SELECT cycle, contract_id, account_ord, character_id, type, is_valid FROM new_contracts
